SELECT seller, datetimezone::DATE AS batch_date,
    if(dedup_key = 'product_name', product_name, filled.product_url) AS dedup_value,
    first(listing_id ORDER BY event_time DESC, listing_id DESC) AS listing_id, count(*) AS copies
FROM raw_listings JOIN {{ event_times }} USING (listing_id)
    JOIN {{ fill_listing_defaults }} AS filled USING (listing_id)
LEFT JOIN seller_profiles ON seller = feed
WHERE seller <> ''
GROUP BY ALL
