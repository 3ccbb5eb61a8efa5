WITH dated AS (
    SELECT listing_id, local_time::DATE AS date,
        (SELECT arg_min(holiday_name, holiday_id) FROM holiday_calendar WHERE holiday_date = local_time::DATE)
            AS holiday
    FROM {{ event_times }}
)
SELECT listing_id, strftime(date, '%Y%m%d')::BIGINT AS date_id, date,
    day(date)::INT AS day, year(date)::INT AS year, month(date)::INT AS month, quarter(date)::INT AS quarter,
    monthname(date) AS month_name, dayname(date) AS day_name, isodow(date)::INT AS day_of_week,
    dayofyear(date)::INT AS day_of_year, weekofyear(date)::INT AS week_of_year,
    isodow(date) IN (5, 6) AS is_weekend, (holiday IS NOT NULL)::INT AS is_holyday,
    coalesce(holiday, 'N/A') AS holyday_name, NOT is_weekend AS is_workday,
    year % 4 = 0 AND (year % 100 <> 0 OR year % 400 = 0) AS is_leap_year,
    month(date - 1) <> month AS is_month_start, month(date + 1) <> month AS is_month_end,
    quarter(date - 1) <> quarter AS is_quarter_start, quarter(date + 1) <> quarter AS is_quarter_end,
    year(date - 1) <> year AS is_year_start, year(date + 1) <> year AS is_year_end,
    day_name = 'Monday' AS is_week_start, day_name = 'Sunday' AS is_week_end,
    ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season,
    season = 'Winter' AS is_winter, season = 'Spring' AS is_spring,
    season = 'Summer' AS is_summer, season = 'Autumn' AS is_autumn
FROM dated
