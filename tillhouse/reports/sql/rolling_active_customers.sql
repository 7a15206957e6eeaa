WITH activity AS (
    SELECT DISTINCT customer_id, created_at::DATE AS day, min(day) OVER (PARTITION BY customer_id) AS first_day
    FROM raw_transactions
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date FROM activity
)
SELECT activity_date,
       count(DISTINCT customer_id) FILTER (day = activity_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (day > activity_date - 7) AS active_7d,
       count(DISTINCT customer_id) AS active_28d,
       count(DISTINCT customer_id) FILTER (first_day = activity_date) AS new_customers
FROM calendar LEFT JOIN activity ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY 1
