WITH steps AS (
    SELECT event_name AS from_event, lead(event_name) OVER in_order AS to_event,
           epoch_us(lead(event_time) OVER in_order) - epoch_us(event_time) AS microseconds
    FROM raw_clicks
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL AND event_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY session_id ORDER BY event_time, event_id)
)
SELECT from_event, to_event, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS probability,
       avg(microseconds) / 1e6 AS mean_seconds
FROM steps
GROUP BY 1, 2
