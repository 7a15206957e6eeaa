SELECT 'daily_sales_by_order' AS report, sales_date::VARCHAR AS entity, NULL::VARCHAR AS detail,
       total_orders::BIGINT AS quantity, total_revenue::DOUBLE AS measure
FROM {{marts/daily_sales_by_order}}
UNION ALL
SELECT 'top_products', product_id::VARCHAR, product_name, total_quantity::BIGINT, total_revenue
FROM {{reports/top_products}}
UNION ALL
SELECT 'traffic_engagement', event_date::VARCHAR, traffic_source, engagement_rank, events_per_session
FROM {{reports/traffic_engagement}}
UNION ALL
SELECT 'segment_value', gender, device_type, paid_orders::BIGINT, total_spent FROM {{reports/segment_value}}
UNION ALL
SELECT 'payment_method_success', payment_method, NULL, order_count, success_rate FROM {{reports/payment_method_success}}
UNION ALL
SELECT 'day_freshness', check_date::VARCHAR, first_missing, transaction_rows, click_rows FROM {{quality/day_freshness}}
UNION ALL
SELECT 'mart_blocking_orders', booking_id, defect, NULL, NULL FROM {{quality/mart_blocking_orders}}
