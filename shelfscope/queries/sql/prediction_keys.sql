SELECT listing_id, name_key, {{ classification_key(name_key) }} AS classification_key
FROM (SELECT listing_id, {{ name_key(title) }} AS name_key FROM raw_listings)
