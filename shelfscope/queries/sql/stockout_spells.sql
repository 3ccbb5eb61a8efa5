WITH observations AS (
    SELECT product_sk, seller_sk, date_id, time_id, product_availability = 0 AS sold_out,
        count(*) FILTER (product_availability <> 0) OVER series AS spell, lead(date_id) OVER series AS next_date_id
    FROM {{ fact_product }} JOIN {{ dim_product }} USING (product_sk)
    WHERE product_availability IS NOT NULL AND NOT {{ placeholder(product_url) }}
    WINDOW series AS (PARTITION BY product_sk, seller_sk ORDER BY date_id, time_id)
)
SELECT product_sk, seller_sk, min(date_id) AS start_date_id, first(time_id ORDER BY date_id, time_id) AS start_time_id,
    max(date_id) AS last_date_id, count(*) AS observations,
    last(next_date_id ORDER BY date_id, time_id) AS restocked_date_id
FROM observations WHERE sold_out GROUP BY product_sk, seller_sk, spell
