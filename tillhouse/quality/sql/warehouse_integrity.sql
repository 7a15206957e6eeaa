SELECT 'products' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT id) AS violations
FROM raw_products
UNION ALL SELECT 'customers', 'primary_key', count(*) - count(DISTINCT customer_id) FROM raw_customers
UNION ALL SELECT 'clicks', 'primary_key', count(*) - count(DISTINCT event_id) FROM raw_clicks
UNION ALL SELECT 'transactions', 'primary_key', count(*) - count(DISTINCT booking_id) FROM raw_transactions
UNION ALL
SELECT 'transactions', 'foreign_key', count(customer_id)
FROM raw_transactions ANTI JOIN raw_customers USING (customer_id)
