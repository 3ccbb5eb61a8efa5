SELECT feed, url, last(category ORDER BY logged_at, entry_id) FILTER (category IS NOT NULL) AS category,
    list_reduce(list(status ORDER BY logged_at, entry_id),
        lambda held, written: if(written IS NULL OR (held = 'done' AND written = 'pending'), held, written), 'pending'
    ) AS status,
    last(error ORDER BY logged_at, entry_id) FILTER (error IS NOT NULL) AS error,
    last(source ORDER BY logged_at, entry_id) FILTER (source IS NOT NULL) AS source,
    count(*) AS writes, max(logged_at) AS last_logged_at
FROM url_worklist GROUP BY feed, url
