WITH events AS (
    SELECT feed, 'url' AS event, status FROM {{ upsert_url_worklist }}
    UNION ALL BY NAME SELECT feed, 'fetch' AS event, http_status = 200 AND body IS NOT NULL AS is_good
        FROM landed_payloads
    UNION ALL BY NAME SELECT feed, 'snapshot' AS event, len(variants) AS size,
        snapshot_id = max(snapshot_id) OVER (PARTITION BY feed, handle) AS is_latest FROM storefront_products
)
SELECT feed, count(*) FILTER (event = 'url') AS discovered_urls, count(*) FILTER (status = 'done') AS done_urls,
    count(*) FILTER (status = 'error') AS failed_urls, count(*) FILTER (event = 'fetch') AS fetches,
    count(*) FILTER (is_good) AS good_fetches, count(*) FILTER (event = 'snapshot') AS snapshots,
    count(*) FILTER (is_latest) AS products, coalesce(sum(size) FILTER (is_latest), 0)::BIGINT AS variants,
    count(*) FILTER (is_latest AND size > 1) AS multi_variant_products
FROM events GROUP BY feed
