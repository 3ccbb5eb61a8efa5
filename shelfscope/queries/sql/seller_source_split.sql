WITH ranked AS (
    SELECT product_is_platform_source AS is_platform, product_seller, count(*) AS listings,
        row_number() OVER (PARTITION BY is_platform ORDER BY listings DESC, product_seller) AS place
    FROM {{ wide_listings }} GROUP BY is_platform, product_seller
)
SELECT CASE WHEN is_platform THEN 'platform' WHEN place <= 6 THEN 'seller' ELSE 'rest' END AS segment,
    CASE WHEN is_platform THEN 'Zajelo' WHEN place <= 6 THEN product_seller ELSE 'Other Sellers' END AS source,
    sum(listings)::BIGINT AS total_listings
FROM ranked GROUP BY ALL
