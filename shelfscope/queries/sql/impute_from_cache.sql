WITH filled AS (
    SELECT listing_id, target_field, coalesce(stated, predicted_value, default_value) AS label
    FROM {{ listing_targets }} LEFT JOIN {{ cached_answers }} USING (target_field, cache_key)
)
SELECT * FROM filled PIVOT (min(label) FOR target_field IN (product_category, product_subcategory, product_brand))
