SELECT 'fact_product' AS table_name, count(*) AS row_count, count(DISTINCT fact_id) AS distinct_keys,
    min(fact_id) AS min_key, max(fact_id) AS max_key FROM {{ fact_product }}
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_sk), min(product_sk), max(product_sk)
    FROM {{ dim_product }}
UNION ALL SELECT 'dim_seller', count(*), count(DISTINCT seller_sk), min(seller_sk), max(seller_sk)
    FROM {{ dim_seller }}
UNION ALL SELECT 'dim_date', count(*), count(DISTINCT date_id), min(date_id)::TEXT, max(date_id)::TEXT
    FROM {{ dim_date }}
UNION ALL SELECT 'dim_time', count(*), count(DISTINCT time_id), min(time_id)::TEXT, max(time_id)::TEXT
    FROM {{ dim_time }}
UNION ALL SELECT 'time_spine', count(*), count(DISTINCT date_day), min(date_day)::TEXT, max(date_day)::TEXT
    FROM {{ time_spine }}
