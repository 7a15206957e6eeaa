SELECT booking_id, created_at,
       count(event_id) AS cart_clicks, min(event_time) AS first_cart_at, max(event_time) AS last_cart_at
FROM raw_transactions orders
LEFT JOIN (FROM raw_clicks WHERE event_name = 'CART') clicks
       ON clicks.session_id = orders.session_id
      AND event_time BETWEEN created_at - INTERVAL 60 MINUTE AND created_at
WHERE created_at IS NOT NULL
GROUP BY 1, 2
