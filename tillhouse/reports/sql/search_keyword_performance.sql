WITH searches AS (
    SELECT session_id,
           regexp_replace(trim(lower(event_metadata ->> '$.keywords'), ' '), ' +', ' ', 'g') AS search_term,
           EXISTS (
               FROM raw_transactions orders
               WHERE orders.session_id = clicks.session_id AND payment_status = 'Success' AND created_at >= event_time
           ) AS then_bought
    FROM raw_clicks clicks
    WHERE event_name = 'SEARCH' AND json_type(event_metadata, '$.keywords') = 'VARCHAR'
)
SELECT search_term, count(*) AS search_count, count(DISTINCT session_id) AS session_count,
       count(DISTINCT session_id) FILTER (then_bought) AS buying_sessions
FROM searches
WHERE search_term <> ''
GROUP BY 1
