SELECT time_id, time_12, time_24, hour_12, hour_24, minute, second, meridiem, is_am, is_pm, part_of_day,
    is_morning, is_afternoon, is_evening, is_night, is_noon, is_midnight, is_midday, timestamp_timezone
FROM staged_listings
QUALIFY row_number() OVER (PARTITION BY time_id ORDER BY row_id DESC) = 1
