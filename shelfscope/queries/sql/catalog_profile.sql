WITH priced AS (
    SELECT *, if({{ is_numeral(product_current_price) }}, TRY_CAST(product_current_price AS DOUBLE), NULL) AS price
    FROM raw_listings
)
SELECT coalesce(seller, '') AS seller, count(*) AS listings, count(price) AS valid_prices,
    min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price,
    count(DISTINCT product_url) FILTER (NOT {{ placeholder(product_url) }}) AS distinct_urls,
    count(DISTINCT product_brand) FILTER (NOT {{ placeholder(product_brand) }}) AS distinct_brands,
    count(DISTINCT product_category) FILTER (NOT {{ placeholder(product_category) }}) AS distinct_categories,
    count(*) FILTER (NOT {{ placeholder(product_old_price) }}) AS with_old_price,
    count(*) FILTER (NOT {{ placeholder(product_discount) }}) AS with_discount,
    count(*) FILTER (lower(product_availability) = 'in_stock') AS in_stock,
    count(*) FILTER (regexp_matches(title, '[\x{600}-\x{6FF}]')) AS arabic_titles,
    count(*) FILTER (regexp_matches(product_url, '^https?://')) AS absolute_urls
FROM priced GROUP BY 1
