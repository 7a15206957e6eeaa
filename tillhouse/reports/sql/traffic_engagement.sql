SELECT event_date, traffic_source,
       total_events / nullif(total_sessions, 0) AS events_per_session,
       total_events / sum(total_events) OVER (PARTITION BY event_date) AS event_share,
       if(total_sessions = 0, NULL,
          rank() OVER (PARTITION BY event_date ORDER BY events_per_session DESC NULLS LAST))::INT AS engagement_rank
FROM {{marts/daily_traffic_source_performance}}
