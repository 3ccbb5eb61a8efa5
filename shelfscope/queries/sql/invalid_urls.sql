WITH links AS (
    SELECT 'raw_listings' AS table_name, product_url, product_image_url FROM raw_listings
    UNION ALL SELECT 'staged_listings', product_url, product_image_url FROM staged_listings
    UNION ALL SELECT 'dim_product', product_url, product_image_url FROM {{ dim_product }}
)
SELECT table_name, column_name, url_value, count(*) AS failures
FROM links UNPIVOT (url_value FOR column_name IN (product_url, product_image_url))
WHERE NOT starts_with(url_value, 'http://') AND NOT starts_with(url_value, 'https://')
GROUP BY ALL
