SELECT created_at::DATE AS sales_date, customer_id, gender, device_type,
       count(*) AS total_payments,
       count(*) FILTER (payment_status = 'Success') AS successful_payments,
       count(*) FILTER (payment_status = 'Failed') AS failed_payments,
       sum(if(payment_status = 'Success', total_amount, 0))::DECIMAL(38, 4) AS total_spent,
       avg(if(payment_status = 'Success', total_amount, 0)) AS avg_payment_value
FROM raw_transactions LEFT JOIN raw_customers USING (customer_id)
WHERE created_at IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
