SELECT md5(product_seller) AS seller_sk, product_seller,
    bool_or(product_is_platform_seller) AS product_is_platform_seller
FROM staged_listings GROUP BY product_seller
