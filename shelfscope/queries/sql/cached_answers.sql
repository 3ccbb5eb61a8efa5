SELECT target_field, if(target_field = 'product_brand', name_key, {{ classification_key(name_key) }}) AS cache_key,
    first(predicted_value ORDER BY entry_id DESC) AS predicted_value
FROM (SELECT *, {{ name_key(input_key) }} AS name_key FROM prediction_cache)
WHERE name_key <> ''
GROUP BY ALL
