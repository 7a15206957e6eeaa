SELECT created_at::DATE AS sales_date, product_id, mastercategory AS category,
       sum(quantity)::BIGINT AS total_quantity,
       sum(amount) AS total_revenue,
       count(DISTINCT booking_id) AS total_orders
FROM {{reports/paid_items}}
WHERE product_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2, 3
