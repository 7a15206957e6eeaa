WITH counted AS (
    SELECT day::DATE AS check_date,
           (SELECT count(*) FROM raw_transactions WHERE created_at::DATE = day) AS transaction_rows,
           (SELECT count(*) FROM raw_clicks WHERE event_time::DATE = day) AS click_rows
    FROM generate_series(DATE '2022-06-01', DATE '2022-12-31', INTERVAL 1 DAY) AS calendar(day)
)
SELECT *, transaction_rows > 0 AS has_transactions,
       CASE WHEN transaction_rows = 0 THEN 'transactions' WHEN click_rows = 0 THEN 'clicks' END AS first_missing
FROM counted
