SELECT listing_id, strftime(local_time, '%H%M%S')::INT AS time_id,
    strftime(local_time, '%I:%M:%S') AS time_12, strftime(local_time, '%H:%M:%S') AS time_24,
    strftime(local_time, '%I')::INT AS hour_12, hour(local_time)::INT AS hour_24,
    minute(local_time)::INT AS minute, second(local_time)::INT AS second,
    strftime(local_time, '%p') AS meridiem, meridiem = 'AM' AS is_am, meridiem = 'PM' AS is_pm,
    CASE WHEN hour_24 BETWEEN 5 AND 11 THEN 'morning' WHEN hour_24 BETWEEN 12 AND 16 THEN 'afternoon'
        WHEN hour_24 BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS part_of_day,
    part_of_day = 'morning' AS is_morning, part_of_day = 'afternoon' AS is_afternoon,
    part_of_day = 'evening' AS is_evening, part_of_day = 'night' AS is_night,
    time_id = 120000 AS is_noon, time_id = 0 AS is_midnight, time_id = 120000 AS is_midday
FROM {{ event_times }}
