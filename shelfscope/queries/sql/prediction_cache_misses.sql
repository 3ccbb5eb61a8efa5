SELECT target_field, cache_key, count(*) AS listings, min(title) AS product_name
FROM {{ listing_targets }} ANTI JOIN {{ cached_answers }} USING (target_field, cache_key)
WHERE stated IS NULL AND cache_key <> ''
GROUP BY ALL
