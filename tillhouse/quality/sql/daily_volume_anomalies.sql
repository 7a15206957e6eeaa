WITH days AS (FROM {{quality/day_freshness}}),
volumes AS (
    SELECT 'raw_transactions' AS table_name, check_date, transaction_rows AS row_count FROM days
    UNION ALL SELECT 'raw_clicks', check_date, click_rows FROM days
)
SELECT *, if(count(*) OVER earlier >= 7, median(row_count) OVER earlier, NULL) AS usual_count,
       CASE WHEN usual_count IS NULL THEN 'unknown'
            WHEN row_count < usual_count / 2 THEN 'low'
            WHEN row_count > usual_count * 2 THEN 'high'
            ELSE 'normal' END AS verdict
FROM volumes
WINDOW earlier AS (PARTITION BY table_name ORDER BY check_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
