SELECT created_at::DATE AS sales_date, customer_id, gender, device_type,
       count(DISTINCT booking_id) AS total_payments,
       count(*) FILTER (payment_status = 'Success') AS successful_payments,
       count(*) FILTER (payment_status = 'Failed') AS failed_payments,
       sum(if(payment_status = 'Success', total_amount, 0))::DECIMAL(38, 4) AS total_spent,
       avg(if(payment_status = 'Success', total_amount, 0)) AS avg_payment_value
FROM {{marts/cart_items}} LEFT JOIN raw_customers USING (customer_id)
WHERE created_at IS NOT NULL
  AND sales_date NOT IN (SELECT day FROM {{marts/refused_days}} WHERE mart = 'daily_customer_metrics')
GROUP BY ALL
