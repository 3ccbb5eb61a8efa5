WITH known AS (
    UNPIVOT (
        SELECT md5(product_url) AS dim_product, md5(product_seller) AS dim_seller,
            date_id::TEXT AS dim_date, time_id::TEXT AS dim_time
        FROM staged_listings WHERE loaded_at < '2026-09-01'
    ) ON * INTO NAME table_name VALUE missing_key
), needed AS (
    UNPIVOT (
        SELECT fact_id, product_sk, seller_sk, product_sk AS dim_product, seller_sk AS dim_seller,
            date_id::TEXT AS dim_date, time_id::TEXT AS dim_time
        FROM {{ fact_product }}
    ) ON dim_product, dim_seller, dim_date, dim_time INTO NAME table_name VALUE missing_key
)
SELECT table_name, fact_id, product_sk, seller_sk, missing_key FROM needed
    ANTI JOIN known USING (table_name, missing_key)
