-- The days that each order mart refuses.
WITH items AS (FROM {{marts/cart_items}}),
bad_carts AS (FROM raw_transactions WHERE json_type(product_metadata) <> 'ARRAY')
SELECT DISTINCT mart, created_at::DATE AS day
FROM (
    SELECT 'daily_sales' AS mart, created_at FROM bad_carts
    UNION ALL SELECT 'daily_customer_metrics', created_at FROM bad_carts
    UNION ALL SELECT 'daily_customer_metrics', created_at FROM items WHERE customer_id IS NULL
    UNION ALL SELECT 'daily_product_performance', created_at FROM bad_carts WHERE payment_status = 'Success'
    UNION ALL SELECT 'daily_product_performance', created_at FROM items
              WHERE payment_status = 'Success' AND (malformed OR product_id IS NULL)
)
WHERE created_at IS NOT NULL
