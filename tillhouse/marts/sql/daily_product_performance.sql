SELECT created_at::DATE AS sales_date, product_id,
       productdisplayname AS product_name, mastercategory AS category,
       subcategory AS sub_category, articletype AS article_type,
       sum(quantity)::BIGINT AS total_quantity,
       sum(amount) AS total_revenue,
       count(DISTINCT booking_id) AS total_orders
FROM {{marts/cart_items}} LEFT JOIN raw_products ON id = product_id
WHERE payment_status = 'Success' AND created_at IS NOT NULL
  AND sales_date NOT IN (SELECT day FROM {{marts/refused_days}} WHERE mart = 'daily_product_performance')
GROUP BY ALL
