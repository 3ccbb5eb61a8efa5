WITH judged AS (
    SELECT listing_id,
        concat_ws(',',
            if({{ placeholder(title) }}, 'bad_title', NULL),
            if(regexp_matches(lower(title), {{ whole('test|dummy|lorem ipsum') }}), 'test_row', NULL),
            if({{ is_numeral(product_current_price) }}, NULL, 'bad_price'),
            if(starts_with(product_url, 'https://'), NULL, 'bad_url'),
            if(starts_with(product_image_url, 'https://'), NULL, 'bad_image')) AS faults,
        concat_ws(',',
            if(product_old_price <> '' AND NOT {{ is_numeral(product_old_price) }}, 'bad_old_price', NULL),
            if(product_discount <> '' AND NOT {{ is_numeral(product_discount) }}, 'bad_discount', NULL),
            if(timestamp_timezone = 'Africa/Cairo', NULL, 'wrong_zone'),
            if(len(regexp_extract_all(title, '[\x{600}-\x{6FF}]')) > greatest(5, length(title) / 3), 'arabic_title',
                NULL)
        ) AS warnings
    FROM raw_listings
)
SELECT listing_id, trim(faults || ',' || warnings, ',') AS issues, faults = '' AS accepted FROM judged
