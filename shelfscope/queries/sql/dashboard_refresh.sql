WITH views AS (
    SELECT unnest(['all', 'spring_deals', 'tech_direct', 'platform_gaps', 'unbranded_full_price', 'far_future'])
        AS view_name
)
SELECT view_name, count(fact_id) AS total_listings, count(DISTINCT product_sk) AS unique_products,
    count(DISTINCT seller_sk) AS total_sellers,
    count(DISTINCT seller_sk) FILTER (product_is_platform_source) AS platform_sellers,
    coalesce(avg(product_current_price), 0) AS avg_price, coalesce(min(product_current_price), 0) AS min_price,
    coalesce(max(product_current_price), 0) AS max_price, max_price - min_price AS price_range,
    coalesce(avg(product_discount_percentage), 0) AS avg_discount, count(*) FILTER (product_has_discount) AS discounted,
    coalesce(100 * avg(product_availability::INT), 0) AS availability_rate,
    count(*) FILTER (NOT product_availability) AS out_of_stock, min(date) AS first_date, max(date) AS last_date
FROM views LEFT JOIN {{ wide_listings }} ON CASE view_name
    WHEN 'all' THEN true
    WHEN 'spring_deals' THEN date BETWEEN '2026-03-01' AND '2026-05-31' AND product_has_discount
        AND product_availability
    WHEN 'tech_direct'
        THEN product_category IN ('electronics', 'appliances', 'Unknown') AND NOT product_is_platform_source
    WHEN 'platform_gaps' THEN product_is_platform_source AND NOT product_availability
    WHEN 'unbranded_full_price' THEN product_brand IN ('Unbranded', 'unbranded')
        AND product_seller IN ('dukkanix', 'voltessar') AND NOT product_has_discount
    WHEN 'far_future' THEN date >= '2030-01-01' END
GROUP BY view_name
