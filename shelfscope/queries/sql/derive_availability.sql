WITH worded AS (
    SELECT listing_id, availability_strategy AS strategy, lower({{ trim(product_availability) }}) AS wording,
        prices.product_current_price > 0 AS priced
    FROM raw_listings JOIN {{ repair_prices }} AS prices USING (listing_id) LEFT JOIN seller_profiles ON seller = feed
)
SELECT listing_id,
    CASE WHEN strategy = 'stock_string' THEN regexp_matches(coalesce(wording, ''), 'in_stock|true|1|available')
        WHEN strategy = 'price_positive' THEN priced
        WHEN wording IN ('t', 'true', 'y', 'yes', '1') THEN true
        WHEN wording IN ('f', 'false', 'n', 'no', '0') THEN false
        ELSE priced END::INT AS product_availability,
    CASE WHEN wording IN ('true', 'yes', 'y', 'available', 'in stock', 'متوفر', 'متاح', 'موجود', 'عندنا') THEN 1
        WHEN regexp_full_match(wording, '\d{1,9}') THEN TRY_CAST(wording AS INT) ELSE 0 END AS stated_flag
FROM worded
