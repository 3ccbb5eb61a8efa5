WITH cleaned AS (
    SELECT listing_id, {{ clean(title) }} AS full_title, {{ clean(product_brand) }} AS brand FROM raw_listings
), stripped AS (
    SELECT listing_id, split_part(full_title, ' - ', 1) AS head,
        if(brand <> '' AND starts_with(lower(head), lower(brand) || ' '), head[length(brand) + 2:], head) AS unbranded,
        {{ replace_whole(unbranded ;; '\d+(?:\.\d+)? ?(?:ml|l|g|kg|pcs|pc|oz)' ;; '') }} AS unsized,
        {{ replace_whole(unsized ;; 'black|white|silver|gray|grey|red|blue|green|pink|orange|gold' ;; '') }} AS plain,
        coalesce(nullif(trim({{ squeeze(plain) }}, ', '), ''), full_title) AS name
    FROM cleaned
)
SELECT listing_id, nullif(if(length(name) > 120, regexp_replace(name[:120], ' [^ ]*$', ''), name), '') AS short_name
FROM stripped
