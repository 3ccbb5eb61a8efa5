SELECT * FROM {{ column_failures }} WHERE table_name <> 'staged_listings'
UNION ALL SELECT 'fact_product', 'fact_id', 'unique', {{ repeats({{ fact_product }} ;; fact_id) }}
UNION ALL SELECT 'dim_product', 'product_sk', 'unique', {{ repeats({{ dim_product }} ;; product_sk) }}
UNION ALL SELECT 'dim_product', 'product_url', 'unique', {{ repeats({{ dim_product }} ;; product_url) }}
UNION ALL SELECT 'dim_seller', 'seller_sk', 'unique', {{ repeats({{ dim_seller }} ;; seller_sk) }}
UNION ALL SELECT 'dim_seller', 'product_seller', 'unique', {{ repeats({{ dim_seller }} ;; product_seller) }}
UNION ALL SELECT 'dim_date', 'date_id', 'unique', {{ repeats({{ dim_date }} ;; date_id) }}
UNION ALL SELECT 'dim_date', 'date', 'unique', {{ repeats({{ dim_date }} ;; date) }}
UNION ALL SELECT 'dim_time', 'time_id', 'unique', {{ repeats({{ dim_time }} ;; time_id) }}
UNION ALL SELECT 'fact_product', 'product_sk', 'relationship', count(*)
    FROM {{ fact_product }} ANTI JOIN {{ dim_product }} USING (product_sk)
UNION ALL SELECT 'fact_product', 'seller_sk', 'relationship', count(*)
    FROM {{ fact_product }} ANTI JOIN {{ dim_seller }} USING (seller_sk)
UNION ALL SELECT 'fact_product', 'date_id', 'relationship', count(*)
    FROM {{ fact_product }} ANTI JOIN {{ dim_date }} USING (date_id)
UNION ALL SELECT 'fact_product', 'time_id', 'relationship', count(*)
    FROM {{ fact_product }} ANTI JOIN {{ dim_time }} USING (time_id)
