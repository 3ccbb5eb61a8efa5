WITH parsed AS (
    SELECT listing_id, {{ amount(product_current_price) }} AS current_price,
        {{ amount(product_old_price) }} AS stated_old,
        {{ trim(product_discount) }} AS discount,
        regexp_replace(lower(product_availability), '[ \t-\r_-]', '', 'g') AS stock
    FROM raw_listings
)
SELECT listing_id, current_price, if(stated_old > current_price, stated_old, NULL) AS old_price,
    coalesce(if({{ is_numeral(discount) }}, TRY_CAST(discount AS DOUBLE), NULL),
        TRY_CAST(regexp_extract(discount, '(\d+(\.\d+)?)%', 1) AS DOUBLE),
        (old_price - current_price) / old_price * 100) AS discount_percent,
    CASE WHEN regexp_matches(stock, 'outofstock|unavailable|notavailable|غيرمتوفر|^(false|no|0+)$') THEN 'out_of_stock'
        WHEN regexp_matches(stock, 'instock|available|متوفر|^(true|yes|\d+)$') THEN 'in_stock'
        ELSE 'unknown' END AS stock_status
FROM parsed
