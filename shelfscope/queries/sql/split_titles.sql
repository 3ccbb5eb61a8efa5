WITH headed AS (
    SELECT listing_id, [cut FOR cut IN generate_series(1, length(title)) IF title[cut:cut + 2] = ' - '][-1] AS last_cut,
        coalesce(title[:last_cut - 1], title) AS head, title[last_cut + 3:] AS suffix
    FROM raw_listings
), marks AS (
    SELECT listing_id, min(position) AS mark
    FROM (SELECT *, unnest(generate_series(1, length(head))) AS position FROM headed)
    WHERE regexp_matches(head[position:], '(?i)^(dual sim|single sim|smart tv|wi-fi|bluetooth)')
        OR (regexp_matches(head[position:],
            '(?i)^(4k|8k|\d+\s*(gb|tb|mb|kg|liters?|l|w|watt|hz|mah)|\d+(\.\d+)?\s*(inch|cm))($|[^\pL\pN_])')
            AND NOT regexp_matches(head[:position - 1], '[\pL\pN_]$'))
    GROUP BY listing_id
), parted AS (
    SELECT listing_id, suffix, coalesce(rtrim(head[:mark - 1], ',- '), split_part(head, ',', 1)) AS base,
        head[coalesce(mark, nullif(strpos(head, ','), 0) + 1):] AS rest
    FROM headed LEFT JOIN marks USING (listing_id)
)
SELECT listing_id, nullif({{ trim(base) }}, '') AS base_name, nullif({{ trim(rest) }}, '') AS specifications,
    nullif({{ trim(suffix) }}, '') AS color_suffix
FROM parted
