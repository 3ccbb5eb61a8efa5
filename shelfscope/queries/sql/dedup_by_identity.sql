WITH identified AS (
    SELECT listing_id, coalesce(seller, '') AS feed,
        [parameter[4:] FOR parameter IN string_split(regexp_extract(product_url, '^[^?#]*\?([^#]*)', 1), '&')
            IF parameter[:3] = 'id=' AND parameter <> 'id='][1] AS id,
        CASE WHEN id IS NOT NULL THEN ['id', id]
            WHEN NOT {{ placeholder(product_url) }} THEN ['url', {{ trim(product_url) }}]
            ELSE ['content', coalesce(title, ''), coalesce(product_current_price, ''), coalesce(product_image_url, '')]
        END AS identity
    FROM raw_listings
)
SELECT listing_id, identity[1] AS identity_kind, min(listing_id) OVER (PARTITION BY feed, identity) AS kept_listing_id,
    kept_listing_id = listing_id AS is_kept
FROM identified
