SELECT if(grouping(product_seller) = 1, 'table', 'seller') AS scope, coalesce(product_seller, '') AS product_seller,
    max(date) AS newest_date, (DATE '2026-10-01' - newest_date)::INT AS age_days,
    CASE WHEN age_days IS NULL OR age_days > 7 THEN 'error' WHEN age_days > 3 THEN 'warn' ELSE 'pass' END AS status
FROM staged_listings GROUP BY ROLLUP (product_seller)
