WITH offers AS (
    SELECT product_url, product_seller, product_current_price AS price, {{ name_key(product_name) }} AS name_key
    FROM staged_listings WHERE NOT {{ placeholder(product_url) }} AND NOT {{ blank(product_seller) }}
    QUALIFY row_number() OVER (PARTITION BY product_url, product_seller ORDER BY date_id DESC, time_id DESC,
        row_id DESC)
        = 1 AND price > 0 AND product_availability = 1
)
SELECT name_key, count(DISTINCT product_seller) AS sellers, count(*) AS offers,
    min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price,
    (max_price - min_price) / min_price * 100 AS spread_percent,
    first(product_seller ORDER BY price, product_seller, product_url) AS cheapest_seller,
    first(product_url ORDER BY price, product_seller, product_url) AS cheapest_url
FROM offers WHERE name_key <> '' GROUP BY name_key HAVING sellers >= 2
