SELECT listing_id, product_name, product_url, product_image_url, product_seller,
    if({{ placeholder(product_category) }}, NULL, product_category) AS product_category,
    if({{ placeholder(product_subcategory) }}, NULL, product_subcategory) AS product_subcategory,
    if({{ placeholder(product_brand) }}, 'unbranded', product_brand) AS product_brand,
    product_ram, product_storage, product_measuring_unit, timestamp_timezone, product_current_price, product_old_price,
    product_discount_amount, product_discount_percentage, product_weight, product_count, product_has_discount,
    product_availability, product_has_image_url, product_has_ram, product_has_storage, product_is_platform_seller,
    calendar.* EXCLUDE (listing_id), clock.* EXCLUDE (listing_id)
FROM {{ dedup_listings }}
JOIN {{ fill_listing_defaults }} USING (listing_id)
JOIN {{ resolve_taxonomy }} USING (listing_id)
JOIN {{ resolve_brand }} USING (listing_id)
JOIN {{ extract_measure }} USING (listing_id)
JOIN {{ repair_prices }} USING (listing_id)
JOIN {{ derive_availability }} USING (listing_id)
JOIN {{ calendar_features }} AS calendar USING (listing_id)
JOIN {{ clock_features }} AS clock USING (listing_id)
