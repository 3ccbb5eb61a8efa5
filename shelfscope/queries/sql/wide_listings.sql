SELECT fact_id, product_sk, seller_sk,
    {{ or_zero(product_current_price) }} AS product_current_price,
    {{ or_zero(product_old_price) }} AS product_old_price,
    {{ or_zero(product_discount_amount) }} AS product_discount_amount,
    {{ or_zero(product_discount_percentage) }} AS product_discount_percentage,
    product_has_discount IS TRUE AS product_has_discount, product_availability IS TRUE AS product_availability,
    {{ or_zero(product_count) }} AS product_count, {{ or_zero(product_weight) }} AS product_weight,
    product_measuring_unit, product_name,
    if({{ blank(product_brand) }}, 'Unbranded', product_brand) AS product_brand,
    if({{ blank(product_category) }}, 'Unknown', product_category) AS product_category,
    product_subcategory, product_url, product_has_image_url IS TRUE AS product_has_image_url, product_image_url,
    product_has_ram IS TRUE AS product_has_ram, product_has_storage IS TRUE AS product_has_storage,
    if({{ blank(product_seller) }}, 'Unknown Seller', product_seller) AS product_seller,
    product_is_platform_seller IS TRUE AS product_is_platform_seller,
    date, day, month, year, quarter, month_name, day_name, season, is_weekend IS TRUE AS is_weekend,
    hour_24, hour_12, minute, part_of_day,
    product_is_platform_seller IS TRUE OR product_seller ILIKE '%zajelo%' OR contains(product_seller, 'زاجيلو')
        AS product_is_platform_source
FROM {{ fact_product }} JOIN {{ dim_product }} USING (product_sk) JOIN {{ dim_seller }} USING (seller_sk)
JOIN {{ dim_date }} USING (date_id) JOIN {{ dim_time }} USING (time_id)
