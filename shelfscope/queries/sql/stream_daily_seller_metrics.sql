SELECT seller, local_time::DATE AS event_date, count(*) AS listings,
    avg(prices.product_current_price) AS avg_price, avg(product_discount_percentage) AS avg_discount,
    count(*) FILTER (product_has_discount = 1) AS discounted_listings,
    count(*) FILTER (stock.product_availability = 1) AS in_stock_listings
FROM raw_listings JOIN {{ event_times }} USING (listing_id)
JOIN {{ repair_prices }} AS prices USING (listing_id) JOIN {{ derive_availability }} AS stock USING (listing_id)
WHERE seller <> ''
GROUP BY ALL
