SELECT created_at::DATE AS sales_date,
       count(DISTINCT booking_id) AS total_orders,
       count(DISTINCT customer_id) AS total_customers,
       sum(total_amount)::DECIMAL(38, 4) AS total_revenue,
       (sign(sum(total_amount)) * ((200 * abs(sum(total_amount)) + count(total_amount))
           // (2 * count(total_amount)))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_order_value,
       count(*) FILTER (payment_status = 'Success') AS successful_payments,
       count(*) FILTER (payment_status = 'Failed') AS failed_payments
FROM {{marts/cart_items}}
WHERE created_at IS NOT NULL
  AND sales_date NOT IN (SELECT day FROM {{marts/refused_days}} WHERE mart = 'daily_sales')
GROUP BY 1
