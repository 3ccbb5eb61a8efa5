WITH dated AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS scrape_date,
        unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain
    FROM {{ fact_product }} WHERE length(date_id::TEXT) = 8
)
SELECT grain, date_trunc(grain, scrape_date)::DATE AS period_start, count(*) AS total_product_listings,
    avg(product_current_price) AS average_product_price, avg(product_discount_percentage) AS discount_rate,
    sum(product_availability)::BIGINT AS in_stock_listings, sum(product_has_discount)::BIGINT AS discounted_listings
FROM dated WHERE scrape_date IS NOT NULL
GROUP BY ALL
