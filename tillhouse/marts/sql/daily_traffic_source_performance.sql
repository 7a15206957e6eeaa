SELECT event_time::DATE AS event_date,
       coalesce(traffic_source, 'Unknown') AS traffic_source,
       count(DISTINCT session_id) AS total_sessions,
       count(*) AS total_events,
       count(DISTINCT event_name) AS unique_events
FROM raw_clicks
WHERE event_time IS NOT NULL
GROUP BY 1, 2
