SELECT seller, product_url, listing_id, event_time,
    prices.product_current_price, prices.product_old_price, stock.product_availability
FROM raw_listings JOIN {{ event_times }} USING (listing_id)
JOIN {{ repair_prices }} AS prices USING (listing_id) JOIN {{ derive_availability }} AS stock USING (listing_id)
WHERE seller <> '' AND NOT {{ placeholder(product_url) }}
QUALIFY row_number() OVER (PARTITION BY seller, product_url ORDER BY event_time DESC, listing_id DESC) = 1
