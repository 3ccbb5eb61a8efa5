SELECT product_category AS category, count(*) AS total_listings, avg(product_current_price) AS avg_price,
    avg(product_discount_percentage) AS avg_discount, 100 * avg(product_availability::INT) AS availability_rate,
    count(*) FILTER (product_has_discount) AS discounted_count
FROM {{ wide_listings }} GROUP BY ALL
