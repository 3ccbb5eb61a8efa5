WITH outcomes AS (
    SELECT product_url, CASE WHEN min(loaded_at) >= '2026-07-01' THEN 'inserted'
        WHEN first(loaded_at ORDER BY date_id DESC, time_id DESC, row_id DESC) >= '2026-07-01' THEN 'updated'
        ELSE 'kept' END AS outcome
    FROM staged_listings GROUP BY product_url
)
SELECT * FROM {{ dim_product }} JOIN outcomes USING (product_url)
