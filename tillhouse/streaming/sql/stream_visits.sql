WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY session_id ORDER BY event_time)
                  + INTERVAL 30 MINUTE AS after_pause
    FROM raw_clicks
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY session_id ORDER BY event_time) AS visit FROM marked
)
SELECT session_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS click_count,
       count(*) FILTER (event_name = 'CHECKOUT') > 0 AS checked_out
FROM numbered
GROUP BY session_id, visit
