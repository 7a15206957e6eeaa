SELECT payload AS event_metadata, count(*) AS click_count, rank() OVER (ORDER BY count(*) DESC) AS frequency_rank
FROM (
    SELECT if(coalesce(event_metadata, '') IN {{sources/missing_words}}, 'No_Choice', event_metadata) AS payload
    FROM {{profiling/period_clicks}}
)
GROUP BY payload
