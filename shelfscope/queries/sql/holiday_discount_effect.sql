WITH days AS (
    SELECT product_category AS category,
        CASE WHEN date IN (SELECT holiday_date FROM holiday_calendar) THEN 'holiday'
            WHEN dayname(date) IN ('Friday', 'Saturday') THEN 'weekend' ELSE 'workday' END AS day_type,
        count(*) AS listings, avg(product_discount_percentage) AS avg_discount,
        100 * avg(product_has_discount::INT) AS discounted_rate
    FROM {{ wide_listings }} WHERE date IS NOT NULL GROUP BY category, day_type
)
SELECT days.*, days.avg_discount / nullif(workdays.avg_discount, 0) AS discount_ratio
FROM days LEFT JOIN days AS workdays ON workdays.category = days.category AND workdays.day_type = 'workday'
