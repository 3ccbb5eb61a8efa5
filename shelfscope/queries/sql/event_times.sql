WITH parts AS (
    SELECT listing_id, regexp_extract(scraping_time,
        '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?$',
        ['clock', 'sign', 'hours', 'minutes']) AS stated
    FROM raw_listings
), parsed AS (
    SELECT listing_id, TRY_CAST(stated.clock AS TIMESTAMP) AS clock, if(stated.sign = '-', -1, 1)
        * coalesce(TRY_CAST(stated.hours AS INT) * 60 + TRY_CAST(stated.minutes AS INT), 0) AS minutes_ahead
    FROM parts
)
SELECT listing_id,
    least(if(year(clock) >= 1, clock - to_minutes(minutes_ahead), NULL), TIMESTAMP '2027-01-05') AS event_time,
    timezone('Africa/Cairo', timezone('UTC', event_time)) AS local_time
FROM parsed
