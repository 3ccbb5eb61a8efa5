WITH asked AS (
    SELECT *, string_split(cache_key, ' ') AS words, [length(word) FOR word IN words] AS lengths
    FROM {{ prediction_cache_misses }} WHERE NOT regexp_matches(cache_key, '[\x{600}-\x{6FF}]')
), answers AS (
    SELECT * FROM {{ cached_answers }}
    UNION ALL
    SELECT target_field, cache_key, CASE target_field WHEN 'product_brand' THEN words[1]
        WHEN 'product_subcategory' THEN words[-1] ELSE words[list_position(lengths, list_max(lengths))] END
    FROM asked
), filled AS (
    SELECT listing_id, target_field, coalesce(stated, predicted_value, default_value) AS label
    FROM {{ listing_targets }} LEFT JOIN answers USING (target_field, cache_key)
)
SELECT * FROM filled PIVOT (min(label) FOR target_field IN (product_category, product_subcategory, product_brand))
