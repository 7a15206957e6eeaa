SELECT payment_method,
       count(*) AS order_count,
       count(*) FILTER (payment_status = 'Success') AS successful_orders,
       count(*) FILTER (payment_status = 'Failed') AS failed_orders,
       successful_orders / order_count AS success_rate,
       coalesce(sum(total_amount) FILTER (payment_status = 'Failed'), 0)::BIGINT AS failed_amount
FROM raw_transactions
GROUP BY 1
