WITH planned AS (
    SELECT feed, url, coalesce(category, '') AS category, min(logged_at) AS first_logged_at
        FROM url_worklist GROUP BY ALL
)
SELECT planned.*, count(fetch_id) AS failed_fetches
FROM planned LEFT JOIN landed_payloads USING (feed, url)
GROUP BY ALL HAVING count(*) FILTER (http_status = 200 AND body IS NOT NULL) = 0
