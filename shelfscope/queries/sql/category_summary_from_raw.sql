WITH observations AS (
    SELECT *, first_value(product_category)
        OVER (PARTITION BY product_url ORDER BY date_id DESC, time_id DESC, listing_id DESC) AS latest_category
    FROM {{ clean_listings }}
    QUALIFY listing_id = max(listing_id) OVER (PARTITION BY product_url, product_seller, date_id, time_id)
)
SELECT if({{ blank(latest_category) }}, 'Unknown', latest_category) AS category, count(*) AS total_listings,
    avg(product_current_price) AS avg_price, avg(coalesce(product_discount_percentage, 0)) AS avg_discount,
    100 * avg(product_availability) AS availability_rate, count(*) FILTER (product_has_discount = 1) AS discounted_count
FROM observations GROUP BY ALL
