WITH products AS (
    SELECT * FROM storefront_products QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY feed, handle)
), unnested AS (
    SELECT *, unnest(variants) AS item, generate_subscripts(variants, 1) AS position FROM products
), described AS (
    SELECT feed, handle, position, shop_url, item, category, {{ clean(title) }} AS product_title,
        {{ clean(item.title) }} AS option, nullif({{ clean(vendor) }}, '') AS brand,
        {{ amount(item.price) }} / if(minor_units, 100, 1) AS current_price,
        {{ amount(item.compare_at_price) }} / if(minor_units, 100, 1) AS compare_at,
        [image FOR image IN list_prepend(item.featured_image, images) IF NOT {{ blank(image) }}][1] AS first_image,
        len([tag FOR tag IN tags IF tag ILIKE '%out-of-stock%' OR tag ILIKE '%out of stock%']) > 0 AS tagged_out
    FROM unnested JOIN {{ primary_collection }} USING (feed, handle) LEFT JOIN seller_profiles USING (feed)
)
SELECT feed, handle, (position - 1)::INT AS variant_index,
    product_title || if(lower(option) IN ('', 'default title'), '', ' - ' || option) AS title, brand, current_price,
    if(compare_at > current_price, compare_at, NULL) AS old_price,
    (old_price - current_price) / old_price * 100 AS discount_percent,
    concat(shop_url, '/products/', handle, '?variant=' || item.id) AS url,
    regexp_replace(first_image, '^//', 'https://') AS image_url,
    if(item.available AND tagged_out IS NOT TRUE, 'in_stock', 'out_of_stock') AS availability, category
FROM described WHERE product_title <> '' AND current_price > 0 AND first_image IS NOT NULL
