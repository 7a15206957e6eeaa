SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(back) AS window_start, payment_method,
       count(*) AS order_count,
       count(*) FILTER (payment_status = 'Failed') AS failed_orders,
       order_count >= 5 AND 2 * failed_orders >= order_count AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM raw_transactions WHERE created_at IS NOT NULL)
GROUP BY 1, 2
