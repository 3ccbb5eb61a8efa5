WITH entities AS (
    SELECT 'category' AS entity, category AS label, * EXCLUDE (category) FROM {{ category_summary }}
    UNION ALL BY NAME SELECT 'seller' AS entity, seller AS label, * EXCLUDE (seller) FROM {{ seller_summary }}
    UNION ALL BY NAME SELECT 'brand' AS entity, product_brand AS label, count(*) AS total_listings,
        avg(product_current_price) AS avg_price FROM {{ wide_listings }} GROUP BY ALL
), lists(entity, ranking, places) AS (
    VALUES ('category', 'total_listings', 12), ('category', 'avg_price', 14), ('category', 'avg_discount', 14),
        ('category', 'availability_rate', 14), ('category', 'cheapest', 5), ('seller', 'total_listings', 12),
        ('seller', 'unique_products', 12), ('seller', 'avg_price', 12), ('seller', 'avg_discount', 12),
        ('seller', 'availability_rate', 12), ('brand', 'total_listings', 10)
), scored AS (
    SELECT *, CASE ranking WHEN 'total_listings' THEN total_listings WHEN 'unique_products' THEN unique_products
        WHEN 'avg_discount' THEN avg_discount WHEN 'availability_rate' THEN availability_rate
            ELSE avg_price END AS score
    FROM entities JOIN lists USING (entity) WHERE ranking <> 'cheapest' OR avg_price > 0
)
SELECT entity, ranking, row_number() OVER (PARTITION BY entity, ranking
        ORDER BY round(score, 6) * if(ranking = 'cheapest', 1, -1), label, is_platform_source)::INT AS place,
    label, score, avg_price
FROM scored QUALIFY place <= places
