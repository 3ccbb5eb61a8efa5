WITH signals AS (
    SELECT listing_id, rtrim(split_part(name_form, ' ', 1), '''') AS first_word, CASE
        WHEN brand_form IS NOT NULL THEN ['brand_column', brand_form]
        WHEN category_form IN (SELECT brand FROM {{ brands_used_as_categories }})
            THEN ['category_brand_noise', category_form]
        WHEN subcategory_form IN (SELECT brand FROM {{ brands_used_as_categories }})
            THEN ['subcategory_brand_noise', subcategory_form]
        WHEN brand_strategy = 'title_only' AND length(first_word) >= 2 AND NOT {{ placeholder(first_word) }}
            THEN ['product_name_first_token', first_word]
        ELSE ['llm_pending', NULL] END AS signal
    FROM raw_listings JOIN {{ normalize_labels }} USING (listing_id) LEFT JOIN seller_profiles ON seller = feed
)
SELECT listing_id, {{ capitalize(signal[2]) }} AS product_brand, signal[1] AS product_brand_source FROM signals
