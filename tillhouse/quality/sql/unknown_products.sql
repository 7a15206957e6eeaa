SELECT product_id,
       count(DISTINCT booking_id) AS order_count,
       count(*) AS item_count,
       coalesce(sum(amount) FILTER (payment_status = 'Success'), 0) AS paid_revenue,
       min(created_at) AS first_seen,
       max(created_at) AS last_seen
FROM {{marts/cart_items}}
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM raw_products)
GROUP BY product_id
