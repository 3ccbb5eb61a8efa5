WITH labels AS (
    UNPIVOT (SELECT product_category AS category, product_brand AS brand, product_seller AS seller
        FROM {{ wide_listings }})
    ON * INTO NAME facet VALUE label
), passing AS (
    SELECT product_is_platform_source AS is_platform FROM {{ wide_listings }}
    WHERE product_availability AND date >= '2026-04-01'
)
SELECT facet, label, row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC, label)::INT AS place,
    count(*) AS listings
FROM labels GROUP BY facet, label QUALIFY place <= 120
UNION ALL SELECT 'source', 'all', 1, count(*) FROM passing
UNION ALL SELECT 'source', 'platform', 2, count(*) FROM passing WHERE is_platform
UNION ALL SELECT 'source', 'other', 3, count(*) FROM passing WHERE NOT is_platform
