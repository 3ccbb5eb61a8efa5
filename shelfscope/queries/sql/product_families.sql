WITH members AS (
    SELECT listing_id, seller, coalesce({{ slug(concat_ws(' ', brand, resolved.product_category, base_name, ram_gb,
        floor(storage_gb + 0.5)::INT)) }}, 'unknown') AS family_slug
    FROM raw_listings JOIN {{ match_brand_and_color }} USING (listing_id) JOIN {{ split_titles }} USING (listing_id)
    JOIN {{ resolve_taxonomy }} AS resolved USING (listing_id) JOIN {{ extract_memory_storage }} USING (listing_id)
)
SELECT listing_id, family_slug, sha1(family_slug)[:12] AS family_id,
    count(*) OVER relatives AS family_listings, count(DISTINCT seller) OVER relatives AS family_sellers
FROM members WINDOW relatives AS (PARTITION BY family_slug)
