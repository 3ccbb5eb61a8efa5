WITH absolute AS (
    SELECT listing_id, replace({{ trim(product_url) }}, '&amp;', '&') AS written,
        CASE WHEN written LIKE '//%' THEN 'https:' || written WHEN written LIKE '/%' THEN site_url || written
            ELSE written END AS url
    FROM raw_listings LEFT JOIN seller_profiles ON seller = feed
), parted AS (
    SELECT listing_id, unnest(regexp_extract(url, '(?i)^https?://([^/?#]+)([^?#]*)\??([^#]*)',
        ['host', 'path', 'query']))
    FROM absolute
)
SELECT listing_id, 'https://' || lower(nullif(host, ''))
    || CASE WHEN path = '' THEN '/' WHEN path[:4] IN ('/ar/', '/en/') THEN path[4:] ELSE path END
    || coalesce('?' || nullif(array_to_string([parameter FOR parameter IN string_split(query, '&')
        IF NOT regexp_matches(lower(parameter), '^($|utm_|fbclid|gclid|___store|___from_store)')], '&'), ''), '')
    AS canonical_url
FROM parted
