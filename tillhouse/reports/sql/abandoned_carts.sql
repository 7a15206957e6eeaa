WITH items AS (FROM {{marts/cart_items}}),
adds AS (
    SELECT session_id, product_id, count(*) AS add_count, max(event_time) AS last_added_at
    FROM {{reports/product_clicks}}
    WHERE event_name = 'CART' AND session_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT adds.*,
       EXISTS (FROM items WHERE items.session_id = adds.session_id AND items.product_id = adds.product_id)
           AS payment_attempted
FROM adds ANTI JOIN (FROM items WHERE payment_status = 'Success') USING (session_id, product_id)
