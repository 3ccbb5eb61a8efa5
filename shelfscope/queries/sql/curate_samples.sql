WITH cleaned AS (
    SELECT listing_id, {{ clean(title) }} AS name, {{ amount(product_current_price) }} AS price,
        {{ amount(product_old_price) }} AS old_price, {{ amount(product_discount) }} AS discount,
        nullif({{ clean(product_category) }}, '') AS category, nullif({{ clean(product_brand) }}, '') AS brand,
        nullif(regexp_extract({{ trim(product_url) }}, '(?s)^https?://.*'), '') AS url,
        nullif(regexp_extract({{ trim(product_image_url) }}, '(?s)^https?://.*'), '') AS image_url,
        product_availability AS availability, seller
    FROM raw_listings WHERE NOT {{ blank(seller) }}
), firsts AS (
    SELECT * FROM cleaned WHERE name <> '' AND price IS NOT NULL
    QUALIFY listing_id = min(listing_id) OVER (PARTITION BY seller, url, if(url IS NULL, row(name, price), NULL))
)
SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY seller ORDER BY listing_id) <= 10
