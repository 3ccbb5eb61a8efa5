WITH numerals AS (
    SELECT listing_id, position, lower(title[:position - 1]) AS before, lower(title[position:]) AS rest
    FROM (SELECT listing_id, title, unnest(generate_series(1, length(title))) AS position FROM raw_listings)
    WHERE title[position] BETWEEN '0' AND '9' AND (position = 1 OR title[position - 1] NOT BETWEEN '0' AND '9')
), mentions AS (
    SELECT listing_id, position, regexp_matches(before, '\d\.$') AS is_fraction,
        regexp_extract(rest, '^(?:(\d)\s*x\s*)?(\d+)\s*gb\s*(?:ram|ddr|lpddr|memory)', ['modules', 'size']) AS memory,
        regexp_extract(rest, '^(\d+(?:\.\d+)?)\s*([gt]b)\s*(nvme|ssd|hdd|storage|rom|)', ['size', 'unit', 'medium'])
            AS drive,
        [TRY_CAST(size AS DOUBLE) FOR size IN string_split(regexp_extract(rest, '^(\d+/\d+)($|[^\pL\pN_])', 1), '/')]
            AS pair,
        NOT regexp_matches(before, '[\pL\pN_]$') AND pair[1] BETWEEN 2 AND 256
            AND pair[2] BETWEEN 32 AND 65536 AS is_pair
    FROM numerals
), candidates AS (
    SELECT listing_id, position, CASE WHEN is_pair THEN pair[1]
            WHEN NOT is_fraction AND TRY_CAST(memory.size AS DOUBLE) BETWEEN 2 AND 256
            THEN TRY_CAST(memory.size AS DOUBLE) * coalesce(TRY_CAST(memory.modules AS INT), 1) END AS ram,
        CASE WHEN is_pair THEN pair[2] WHEN is_fraction THEN NULL
            WHEN drive.unit = 'tb' THEN TRY_CAST(drive.size AS DOUBLE) * 1024
            WHEN drive.medium <> '' THEN TRY_CAST(drive.size AS DOUBLE) END AS capacity,
        CASE drive.medium WHEN 'nvme' THEN 'NVMe SSD' WHEN 'ssd' THEN 'SSD' WHEN 'hdd' THEN 'HDD'
            ELSE 'unknown' END AS medium
    FROM mentions
)
SELECT listing_id, max(ram)::INT AS ram_gb, max(capacity) FILTER (capacity BETWEEN 32 AND 65536) AS storage_gb,
    first(medium ORDER BY capacity DESC, position) FILTER (capacity BETWEEN 32 AND 65536) AS storage_type
FROM raw_listings LEFT JOIN candidates USING (listing_id) GROUP BY listing_id
