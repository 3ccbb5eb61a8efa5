SELECT listing_id, title, target_field, if({{ placeholder(stated) }}, NULL, stated) AS stated,
    if(target_field = 'product_brand', name_key, classification_key) AS cache_key,
    if(target_field = 'product_brand', 'unbranded', 'unknown') AS default_value
FROM (SELECT * FROM raw_listings JOIN {{ prediction_keys }} USING (listing_id))
UNPIVOT INCLUDE NULLS (stated FOR target_field IN (product_category, product_subcategory, product_brand))
