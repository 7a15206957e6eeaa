WITH views AS (
    SELECT session_id, min(event_time) AS viewed_at FROM raw_clicks WHERE event_name = 'VIEW' GROUP BY 1
), adds AS (
    SELECT session_id, min(event_time) AS carted_at
    FROM raw_clicks JOIN views USING (session_id)
    WHERE event_name = 'CART' AND event_time >= viewed_at
    GROUP BY 1
), checkouts AS (
    SELECT session_id, min(event_time) AS checked_out_at
    FROM raw_clicks JOIN adds USING (session_id)
    WHERE event_name = 'CHECKOUT' AND event_time >= carted_at
    GROUP BY 1
)
SELECT entry_source AS traffic_source, count(*) AS session_count,
       count(viewed_at) AS viewed, count(carted_at) AS carted, count(checked_out_at) AS checked_out,
       count(checked_out_at) FILTER (paid_orders > 0) AS paid
FROM {{reports/session_summary}}
LEFT JOIN views USING (session_id) LEFT JOIN adds USING (session_id) LEFT JOIN checkouts USING (session_id)
GROUP BY 1
