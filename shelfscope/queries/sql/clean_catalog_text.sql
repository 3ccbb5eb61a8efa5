WITH texts AS (
    SELECT 'title' AS origin, listing_id AS source_id, title AS text FROM raw_listings
    UNION ALL SELECT 'description', snapshot_id, body_html FROM storefront_products
), cleaned AS (
    SELECT origin, source_id, {{ clean(text) }} AS clean_text FROM texts
)
SELECT *, if(regexp_matches(clean_text, '[A-Za-z0-9]'),
    {{ squeeze(regexp_replace(clean_text, '[\x{600}-\x{6FF}]', '', 'g')) }}, '') AS latin_text
FROM cleaned
