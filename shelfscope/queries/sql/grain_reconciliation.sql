WITH grains AS (
    SELECT product_seller, count(*) AS copies, count(DISTINCT product_current_price) AS prices
    FROM staged_listings GROUP BY product_url, product_seller, date_id, time_id
), sellers AS (
    SELECT product_seller, count(*) AS staged_rows, count(DISTINCT row_id) AS distinct_rows
    FROM staged_listings GROUP BY ALL
)
SELECT product_seller, staged_rows, distinct_rows, count(*) AS fact_rows,
    count(*) FILTER (copies > 1) AS repeated_grains, count(*) FILTER (prices > 1) AS conflicting_grains
FROM sellers JOIN grains USING (product_seller) GROUP BY ALL
