WITH described AS (
    SELECT facts.*, product_has_discount::TEXT AS has_discount, product_availability::TEXT AS availability,
        product_measuring_unit AS measuring_unit, product_name, product_category, product_subcategory, product_brand,
        product_seller AS seller_name, product_is_platform_seller::TEXT AS is_platform
    FROM {{ fact_product }} AS facts JOIN {{ dim_product }} USING (product_sk) JOIN {{ dim_seller }} USING (seller_sk)
)
SELECT dimension_name, dimension_value, count(*) AS total_product_listings,
    avg(product_current_price) AS average_product_price, avg(product_discount_percentage) AS discount_rate,
    sum(product_availability)::BIGINT AS in_stock_listings, sum(product_has_discount)::BIGINT AS discounted_listings
FROM described UNPIVOT INCLUDE NULLS (dimension_value FOR dimension_name IN (has_discount, availability,
    measuring_unit, product_name, product_category, product_subcategory, product_brand, seller_name, is_platform))
GROUP BY ALL
