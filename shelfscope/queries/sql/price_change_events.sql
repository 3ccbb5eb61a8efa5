SELECT product_sk, seller_sk, date_id, time_id, lag(date_id) OVER series AS previous_date_id,
    lag(product_current_price) OVER series AS previous_price, product_current_price AS new_price,
    (new_price - previous_price) / previous_price * 100 AS change_percent,
    new_price < min(product_current_price) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS is_new_low
FROM {{ fact_product }} JOIN {{ dim_product }} USING (product_sk)
WHERE product_current_price > 0 AND NOT {{ placeholder(product_url) }}
WINDOW series AS (PARTITION BY product_sk, seller_sk ORDER BY date_id, time_id)
QUALIFY new_price <> previous_price
