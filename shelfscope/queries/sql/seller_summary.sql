WITH sellers AS (
    SELECT product_seller AS seller, product_is_platform_source AS is_platform_source, count(*) AS total_listings,
        count(DISTINCT product_sk) AS unique_products, avg(product_current_price) AS avg_price,
        avg(product_discount_percentage) AS avg_discount, 100 * avg(product_availability::INT) AS availability_rate
    FROM {{ wide_listings }} GROUP BY ALL
)
SELECT *, total_listings / max(total_listings) OVER () * 42 + 10 AS marker_size,
    row_number() OVER (ORDER BY total_listings DESC, seller, is_platform_source) = 1 AS is_top_seller,
    avg(unique_products) OVER () AS avg_products_per_seller
FROM sellers
