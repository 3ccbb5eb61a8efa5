SELECT md5(concat(product_url, date_id, time_id, product_seller)) AS fact_id,
    md5(product_url) AS product_sk, md5(product_seller) AS seller_sk, date_id, time_id,
    product_current_price, product_old_price, product_discount_amount, product_discount_percentage,
    product_has_discount, product_availability, product_count, product_weight, product_measuring_unit
FROM staged_listings
QUALIFY row_number() OVER (PARTITION BY product_url, product_seller, date_id, time_id ORDER BY row_id DESC) = 1
