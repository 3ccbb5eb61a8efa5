WITH rules(table_name, check_name) AS (
    VALUES ('fact_product', 'discount_amount'), ('fact_product', 'discount_percentage'),
        ('fact_product', 'discount_positive'), ('fact_product', 'no_discount_zero'),
        ('dim_time', 'am_pm'), ('dim_time', 'one_part_of_day'), ('dim_date', 'one_season'), ('dim_date', 'quarter'),
        ('dim_date', 'season'), ('dim_date', 'weekend'), ('dim_product', 'image_flag')
), violations AS (
    SELECT check_name FROM {{ discount_rule_violations }} UNION ALL SELECT check_name
        FROM {{ dimension_rule_violations }}
), tests AS (
    SELECT * FROM {{ mart_column_checks }}
    UNION ALL SELECT 'staged_listings', * FROM {{ staging_column_checks }}
    UNION ALL SELECT table_name, '', rules.check_name, count(violations.check_name)
        FROM rules LEFT JOIN violations USING (check_name) GROUP BY ALL
    UNION ALL SELECT table_name, '', 'matching_' || split_part(column_name, '_', 1), failures
        FROM {{ mart_column_checks }} WHERE check_name = 'relationship'
    UNION ALL SELECT 'fact_product', '', 'duplicate_grain',
        {{ repeats({{ fact_product }} ;; row(product_sk, seller_sk, date_id, time_id)::TEXT) }}
    UNION ALL SELECT 'fact_product', '', 'row_count', (count(*) <> (SELECT count(*) FROM {{ fact_product }}))::INT
        FROM (SELECT DISTINCT product_url, product_seller, date_id, time_id FROM staged_listings)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM tests
