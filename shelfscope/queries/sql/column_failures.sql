WITH cells AS (
    SELECT 'staged_listings' AS table_name, * FROM {{ cells(staged_listings) }}
    WHERE column_name NOT IN ('row_id', 'loaded_at')
    UNION ALL SELECT 'fact_product', * FROM {{ cells({{ fact_product }}) }}
    UNION ALL SELECT 'dim_product', * FROM {{ cells({{ dim_product }}) }}
    UNION ALL SELECT 'dim_seller', * FROM {{ cells({{ dim_seller }}) }}
    UNION ALL SELECT 'dim_date', * FROM {{ cells({{ dim_date }}) }}
    UNION ALL SELECT 'dim_time', * FROM {{ cells({{ dim_time }}) }}
), expectations AS (
    SELECT *, table_name = 'staged_listings' AS is_staging, TRY_CAST(cell AS DOUBLE) AS number,
        CASE column_name WHEN 'product_discount_percentage' THEN [0, 100] WHEN 'day' THEN [1, 31]
            WHEN 'year' THEN if(is_staging, [2026, 2028], [2024, 2030]) WHEN 'month' THEN [1, 12]
            WHEN 'quarter' THEN [1, 4] WHEN 'day_of_week' THEN [1, 7] WHEN 'day_of_year' THEN [1, 366]
            WHEN 'week_of_year' THEN [1, 53] WHEN 'hour_24' THEN [0, 23] WHEN 'hour_12' THEN [0, 12]
            WHEN 'minute' THEN [0, 59] WHEN 'second' THEN [0, 59] END AS limits,
        CASE column_name WHEN 'month_name' THEN [monthname(make_date(2000, n, 1)) FOR n IN range(1, 13)]
            WHEN 'day_name' THEN [dayname(make_date(2000, 1, n)) FOR n IN range(1, 8)]
            WHEN 'season' THEN ['Winter', 'Spring', 'Summer', 'Autumn'] WHEN 'meridiem' THEN ['AM', 'PM']
            WHEN 'part_of_day' THEN ['morning', 'afternoon', 'evening', 'night'] END AS accepted,
        column_name IN ('product_category', 'product_subcategory', 'product_brand', 'holyday_name') OR is_staging
            AND column_name IN ('product_measuring_unit', 'product_ram', 'product_storage', 'time_12', 'time_24')
            AS optional
    FROM cells
), judged AS (
    SELECT table_name, column_name, is_row, unnest([
        {check_name: 'not_null', applies: NOT optional, fails: cell IS NULL},
        {check_name: 'not_blank', applies: column_name IN ('product_name', 'product_url', 'product_seller')
            OR (table_name = 'dim_product' AND column_name = 'product_sk'), fails: trim(coalesce(cell, ''), ' ') = ''},
        {check_name: 'non_negative', applies: column_name IN ('product_current_price', 'product_discount_amount',
            'product_discount_percentage', 'product_weight', 'product_count'), fails: number < 0},
        {check_name: 'boolean', applies: regexp_matches(column_name, '^(product_(availability|is_|has_)|is_)'),
            fails: cell NOT IN ('0', '1', 'true', 'false')},
        {check_name: 'accepted_values', applies: accepted IS NOT NULL, fails: NOT list_contains(accepted, cell)},
        {check_name: 'range', applies: limits IS NOT NULL, fails: number NOT BETWEEN limits[1] AND limits[2]}
    ], recursive := true)
    FROM expectations
)
SELECT table_name, column_name, check_name, count(*) FILTER (is_row AND fails) AS failures
FROM judged WHERE applies GROUP BY ALL
