SELECT event_time::DATE AS event_date,
       coalesce(traffic_source, 'Unknown') AS traffic_source,
       count(*) AS click_count,
       count(*) - count(DISTINCT (session_id, event_time, event_name, event_metadata)) AS surplus_clicks,
       surplus_clicks / click_count AS surplus_share
FROM raw_clicks
WHERE session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
