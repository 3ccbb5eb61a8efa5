SELECT feed, handle, collection.title AS name, collection.products_count AS size,
    collection.handle IN ('all', 'best-sellers', 'new-releases', 'newly-restocked', 'featured', 'top-deals',
        'deal-of-the-day', 'under-500', 'under-1000', 'under-5000', 'last-piece', 'exclusive-products', 'pre-order')
        AS is_marketing
FROM storefront_products WHERE NOT {{ blank(collection.handle) }} AND NOT {{ blank(collection.title) }}
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY feed, handle, collection.handle)
