-- The rows of all four marts in one shape.
SELECT 'daily_sales' AS mart, sales_date AS mart_date, 'all' AS entity,
       total_orders AS activity, total_revenue AS total
FROM {{marts/daily_sales}}
UNION ALL
SELECT 'daily_product_performance', sales_date, product_id::TEXT, total_orders, total_revenue
FROM {{marts/daily_product_performance}}
UNION ALL
SELECT 'daily_customer_metrics', sales_date, customer_id::TEXT, total_payments, total_spent
FROM {{marts/daily_customer_metrics}}
UNION ALL
SELECT 'daily_traffic_source_performance', event_date, traffic_source, total_sessions, total_events
FROM {{marts/daily_traffic_source_performance}}
