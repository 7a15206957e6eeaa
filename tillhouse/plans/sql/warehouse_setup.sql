SELECT 'raw' AS layer, 'products' AS relation_name, 'table' AS kind, count(*) AS row_count FROM raw_products
UNION ALL SELECT 'raw', 'customers', 'table', count(*) FROM raw_customers
UNION ALL SELECT 'raw', 'clicks', 'table', count(*) FROM raw_clicks
UNION ALL SELECT 'raw', 'transactions', 'table', count(*) FROM raw_transactions
UNION ALL SELECT 'bi', 'raw_transactions_v', 'view', count(*) FROM {{marts/cart_items}}
UNION ALL SELECT 'bi', 'daily_sales', 'table', 0
UNION ALL SELECT 'bi', 'daily_product_performance', 'table', 0
UNION ALL SELECT 'bi', 'daily_customer_metrics', 'table', 0
UNION ALL SELECT 'bi', 'daily_traffic_source_performance', 'table', 0
