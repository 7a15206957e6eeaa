WITH asked AS (
    SELECT check_date AS mart_date, first_missing,
           unnest(['daily_sales', 'daily_product_performance', 'daily_customer_metrics',
                   'daily_traffic_source_performance']) AS mart
    FROM {{quality/day_freshness}}
), judged AS (
    SELECT mart_date, asked.mart,
           CASE WHEN first_missing IS NOT NULL THEN 'no_data' WHEN day IS NOT NULL THEN 'refused' ELSE 'built'
           END AS status
    FROM asked LEFT JOIN {{marts/refused_days}} refused ON refused.mart = asked.mart AND day = mart_date
)
SELECT judged.*, count(stored.mart) AS row_count, coalesce(sum(total), 0) AS total
FROM judged
LEFT JOIN {{plans/mart_headlines}} stored
       ON stored.mart = judged.mart AND stored.mart_date = judged.mart_date AND status = 'built'
GROUP BY ALL
