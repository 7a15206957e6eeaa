WITH clicks AS (FROM {{reports/product_clicks}} WHERE session_id IS NOT NULL),
views AS (SELECT DISTINCT product_id, session_id FROM clicks WHERE event_name = 'VIEW'),
adds AS (SELECT DISTINCT product_id, session_id FROM clicks WHERE event_name = 'CART'),
buys AS (SELECT DISTINCT product_id, session_id FROM {{reports/paid_items}} WHERE session_id IS NOT NULL),
counted AS (
    SELECT id,
           (SELECT count(*) FROM views WHERE product_id = id) AS view_sessions,
           (SELECT count(*) FROM adds WHERE product_id = id) AS cart_sessions,
           (SELECT count(*) FROM buys WHERE product_id = id) AS buy_sessions,
           (SELECT count(*) FROM views NATURAL JOIN buys WHERE product_id = id) AS converted
    FROM raw_products
)
SELECT id AS product_id, view_sessions, cart_sessions, buy_sessions,
       converted / nullif(view_sessions, 0) AS view_to_buy_rate
FROM counted
