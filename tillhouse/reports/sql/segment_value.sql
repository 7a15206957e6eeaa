SELECT gender, device_type,
       count(*) AS order_count,
       count(*) FILTER (payment_status = 'Success') AS paid_orders,
       count(DISTINCT customer_id) FILTER (payment_status = 'Success') AS paying_customers,
       coalesce(sum(total_amount) FILTER (payment_status = 'Success'), 0)::BIGINT AS total_spent,
       total_spent / nullif(paying_customers, 0) AS spend_per_customer
FROM raw_transactions LEFT JOIN raw_customers USING (customer_id)
GROUP BY 1, 2
