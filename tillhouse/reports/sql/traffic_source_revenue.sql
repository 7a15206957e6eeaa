WITH credited AS (
    SELECT created_at::DATE AS sales_date, total_amount,
           if(event_id IS NULL, 'No_Click', coalesce(traffic_source, 'Unknown')) AS traffic_source
    FROM raw_transactions orders
    LEFT JOIN raw_clicks clicks ON clicks.session_id = orders.session_id AND event_time <= created_at
    WHERE payment_status = 'Success' AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT sales_date, traffic_source, count(*) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue
FROM credited
GROUP BY 1, 2
