WITH occurrences AS (
    SELECT listing_id, kind, label, rule_id, pattern, title FROM raw_listings
    JOIN taxonomy_rules ON kind IN ('brand_name', 'color') AND contains(lower(title), lower(pattern))
), named AS (
    SELECT listing_id,
        first(label ORDER BY length(pattern) DESC, rule_id) FILTER (kind = 'brand_name' AND is_whole) AS title_brand,
        first(label ORDER BY rule_id) FILTER (kind = 'color' AND is_whole) AS color
    FROM (SELECT *, regexp_matches(lower(title), {{ whole(regexp_escape(lower(pattern))) }}) AS is_whole
        FROM occurrences)
    GROUP BY listing_id
), spellings AS (
    SELECT lower(pattern) AS spelling, arg_min(label, rule_id) AS label FROM taxonomy_rules
    WHERE kind = 'brand_name' GROUP BY ALL
), listings AS (
    SELECT listing_id, if({{ placeholder(product_brand) }}, NULL, {{ trim(product_brand) }}) AS stated FROM raw_listings
)
SELECT listing_id, coalesce(label, stated, title_brand) AS brand,
    CASE WHEN stated IS NOT NULL THEN 'stated' WHEN title_brand IS NOT NULL THEN 'title'
        ELSE 'none' END AS brand_source,
    color
FROM listings LEFT JOIN named USING (listing_id) LEFT JOIN spellings ON spelling = lower(stated)
