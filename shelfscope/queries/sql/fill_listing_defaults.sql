WITH judged AS (
    SELECT raw_listings.*, if(keep_row_seller, product_seller, seller) AS stated_seller,
        CASE WHEN product_image_url IS NULL THEN true
            WHEN image_handling = 'placeholder' THEN product_image_url ILIKE '%placeholder%'
            WHEN image_handling = 'unknown' THEN product_image_url = 'unknown' ELSE false END AS no_image
    FROM raw_listings LEFT JOIN seller_profiles ON seller = feed
)
SELECT listing_id,
    if({{ placeholder(title) }}, 'unknown_product', title) AS product_name,
    if({{ placeholder(product_url) }}, 'unknown', product_url) AS product_url,
    if({{ placeholder(timestamp_timezone) }}, 'unknown', timestamp_timezone) AS timestamp_timezone,
    if({{ placeholder(stated_seller) }}, 'unknown_seller', stated_seller) AS product_seller,
    stated_seller IS NOT DISTINCT FROM 'zajelo' AS product_is_platform_seller,
    if(no_image, 'missing_url', product_image_url) AS product_image_url,
    if(no_image OR product_image_url = 'N/A', 0, 1) AS product_has_image_url,
    coalesce(product_ram, 'unknown') AS product_ram,
    if(lower(product_ram) <> 'unknown', 1, 0) AS product_has_ram,
    coalesce(product_storage, 'unknown') AS product_storage,
    if(lower(product_storage) <> 'unknown', 1, 0) AS product_has_storage
FROM judged
