WITH labelled AS (
    SELECT listing_id, seller, resolved.product_category IS NULL AS unresolved,
        if({{ placeholder(raw.product_category) }}, '', lower({{ trim(raw.product_category) }})) AS raw_label
    FROM raw_listings AS raw JOIN {{ resolve_taxonomy }} AS resolved USING (listing_id)
)
SELECT raw_label, count(*) AS listings, count(*) FILTER (unresolved) AS unresolved_listings,
    count(DISTINCT seller) FILTER (unresolved) AS sellers, min(listing_id) FILTER (unresolved) AS example_listing_id
FROM labelled GROUP BY raw_label HAVING bool_or(unresolved)
