WITH items AS (FROM {{marts/cart_items}})
SELECT DISTINCT booking_id, defect, created_at::DATE AS sales_date
FROM (
    SELECT booking_id, created_at, 'cart_not_array' AS defect
    FROM raw_transactions WHERE json_type(product_metadata) <> 'ARRAY'
    UNION ALL
    SELECT booking_id, created_at, 'no_customer' FROM items WHERE customer_id IS NULL
    UNION ALL
    SELECT booking_id, created_at, 'malformed_field' FROM items WHERE payment_status = 'Success' AND malformed
    UNION ALL
    SELECT booking_id, created_at, 'no_product' FROM items WHERE payment_status = 'Success' AND product_text IS NULL
)
WHERE created_at IS NOT NULL
