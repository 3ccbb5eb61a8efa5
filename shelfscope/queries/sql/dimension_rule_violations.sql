SELECT 'dim_time' AS table_name, 'am_pm' AS check_name, time_id::TEXT AS row_key FROM {{ dim_time }}
    WHERE is_am = is_pm OR (meridiem = 'AM' AND is_am = false) OR (meridiem = 'PM' AND is_pm = false)
UNION ALL SELECT 'dim_time', 'one_part_of_day', time_id::TEXT FROM {{ dim_time }}
    WHERE len([flag FOR flag IN [is_morning, is_afternoon, is_evening, is_night] IF flag]) <> 1
UNION ALL SELECT 'dim_date', 'one_season', date_id::TEXT FROM {{ dim_date }}
    WHERE len([flag FOR flag IN [is_winter, is_spring, is_summer, is_autumn] IF flag]) <> 1
UNION ALL SELECT 'dim_date', 'quarter', date_id::TEXT FROM {{ dim_date }}
    WHERE quarter BETWEEN 1 AND 4 AND month NOT BETWEEN quarter * 3 - 2 AND quarter * 3
UNION ALL SELECT 'dim_date', 'season', date_id::TEXT FROM {{ dim_date }}
    WHERE CASE season WHEN 'Winter' THEN month NOT IN (12, 1, 2) WHEN 'Spring' THEN month NOT BETWEEN 3 AND 5
        WHEN 'Summer' THEN month NOT BETWEEN 6 AND 8 WHEN 'Autumn' THEN month NOT BETWEEN 9 AND 11 END
UNION ALL SELECT 'dim_date', 'weekend', date_id::TEXT FROM {{ dim_date }}
    WHERE is_weekend <> (day_name IN ('Friday', 'Saturday'))
UNION ALL SELECT 'dim_product', 'image_flag', product_sk FROM {{ dim_product }}
    WHERE (product_has_image_url = 1 AND lower(product_image_url) = 'missing_url')
        OR (product_has_image_url = 0 AND lower(product_image_url) <> 'missing_url')
