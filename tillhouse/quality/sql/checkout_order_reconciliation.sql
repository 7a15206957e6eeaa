WITH checkouts AS (
    SELECT session_id, count(*) AS clicks, min(event_time) AS first_click
    FROM raw_clicks WHERE event_name = 'CHECKOUT' GROUP BY 1
), orders AS (
    SELECT session_id, count(*) AS orders, min(created_at) AS first_order FROM raw_transactions GROUP BY 1
)
SELECT session_id, coalesce(clicks, 0) AS checkout_clicks, coalesce(orders, 0) AS order_count,
       CASE WHEN orders IS NULL THEN 'no_order' WHEN clicks IS NULL THEN 'no_checkout' ELSE 'count_differs'
       END AS finding,
       least(first_click, first_order) AS first_seen
FROM checkouts FULL JOIN orders USING (session_id)
WHERE session_id IS NOT NULL AND checkout_clicks <> order_count
