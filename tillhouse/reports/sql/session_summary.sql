WITH sessions AS (
    SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS click_count,
           coalesce(first(traffic_source ORDER BY event_time, event_id), 'Unknown') AS entry_source,
           first(event_name ORDER BY event_time, event_id) AS entry_event,
           last(event_name ORDER BY event_time, event_id) AS exit_event
    FROM raw_clicks
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1
)
SELECT sessions.*, count(booking_id) AS paid_orders, coalesce(sum(total_amount), 0)::BIGINT AS revenue
FROM sessions LEFT JOIN (FROM raw_transactions WHERE payment_status = 'Success') USING (session_id)
GROUP BY ALL
