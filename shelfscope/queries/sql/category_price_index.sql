WITH observations AS (
    SELECT product_sk, seller_sk, date_id, time_id, product_current_price AS price,
        if({{ blank(product_category) }}, 'Unknown', product_category) AS category,
        date_trunc('month', try_strptime(date_id::TEXT, '%Y%m%d'))::DATE AS month_start
    FROM {{ fact_product }} JOIN {{ dim_product }} USING (product_sk)
    WHERE price > 0 AND isfinite(price) AND NOT {{ placeholder(product_url) }} AND length(date_id::TEXT) = 8
), monthly AS (
    SELECT product_sk, seller_sk, category, month_start, last(price ORDER BY date_id, time_id) AS price
    FROM observations WHERE month_start IS NOT NULL GROUP BY ALL
), ratios AS (
    SELECT later.category, later.month_start, count(*) AS offers, count(earlier.price) AS matched_offers,
        geomean(later.price / earlier.price) AS monthly_ratio
    FROM monthly AS later LEFT JOIN monthly AS earlier ON later.product_sk = earlier.product_sk
        AND later.seller_sk = earlier.seller_sk AND later.month_start = earlier.month_start + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * coalesce(product(monthly_ratio) OVER (PARTITION BY category ORDER BY month_start), 1) AS price_index
FROM ratios
