WITH delivered AS (
    SELECT target, if(loaded_at < '2026-07-01', 1, 2) AS load_number, staged_listings.* REPLACE (
        if(target <> 'lake' AND year(date) NOT BETWEEN 1 AND 9999, DATE '2027-01-05', date) AS date,
        if(target <> 'lake' AND year(loaded_at) NOT BETWEEN 1 AND 9999, TIMESTAMP '2027-01-05', loaded_at) AS loaded_at)
    FROM staged_listings, (VALUES ('lake'), ('warehouse'), ('warehouse_replace')) AS targets(target)
)
SELECT target, load_number, product_seller, count(*) AS stored_rows, count(DISTINCT row_id) AS distinct_rows,
    min(date) AS first_date, max(date) AS last_date, max(loaded_at) AS last_loaded_at,
    sum(product_current_price) AS price_total, sum(strlen(product_name))::BIGINT AS name_bytes
FROM delivered WHERE target <> 'warehouse_replace' OR load_number = 2
GROUP BY ALL
