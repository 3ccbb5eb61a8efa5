WITH parsed AS (
    SELECT listing_id, price_strategy AS strategy, product_discount AS discount,
        CASE WHEN regexp_full_match(product_current_price, ' *[+-]?\d+(\.\d+)? *')
            THEN TRY_CAST(product_current_price AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(product_old_price, ' *[+-]?\d+(\.\d+)? *')
            THEN TRY_CAST(product_old_price AS DOUBLE) END AS was,
        {{ numeral(product_discount) }} AS stated,
        TRY_CAST(regexp_extract(product_discount, '\d+') AS DOUBLE) AS whole_percent
    FROM raw_listings LEFT JOIN seller_profiles ON seller = feed
), repaired AS (
    SELECT listing_id,
        CASE WHEN strategy IN ('discount_text', 'percent') THEN coalesce(price, 0)
            WHEN was < price THEN was ELSE coalesce(price, 0) END AS now,
        CASE strategy
            WHEN 'discount_text' THEN coalesce(was, CASE
                WHEN regexp_matches(lower(discount), 'egp|pound|جنيه') THEN price + stated
                WHEN contains(discount, '%') THEN price / nullif(1 - stated / 100, 0) END, price, 0)
            WHEN 'percent' THEN coalesce(was, coalesce(price, 0) / nullif(1 - coalesce(whole_percent, 0) / 100, 0))
            ELSE CASE WHEN was < price THEN price ELSE coalesce(was, price, 0) END END AS before
    FROM parsed
)
SELECT listing_id, now AS product_current_price, before AS product_old_price,
    if(before > now, before - now, 0) AS product_discount_amount,
    if(before > now, (before - now) / nullif(before, 0) * 100, 0) AS product_discount_percentage,
    if(before > now, 1, 0) AS product_has_discount
FROM repaired
