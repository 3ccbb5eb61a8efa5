WITH products AS (
    SELECT feed, handle, if({{ blank(product_type) }}, NULL, product_type) AS product_type FROM storefront_products
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY feed, handle)
)
SELECT feed, handle, count(name)::INT AS collection_count,
    coalesce(string_agg(name, ' | ' ORDER BY name), '') AS collections,
    coalesce(first(name ORDER BY is_marketing, size NULLS LAST, length(name), name), product_type) AS category
FROM products LEFT JOIN {{ collection_memberships }} USING (feed, handle) GROUP BY feed, handle, product_type
