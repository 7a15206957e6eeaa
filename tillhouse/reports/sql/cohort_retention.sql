WITH members AS (
    SELECT customer_id, date_trunc('month', first_join_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM raw_customers
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS months_since_join, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention,
       coalesce(sum(total_amount), 0)::BIGINT AS revenue
FROM {{reports/purchases}} JOIN members USING (customer_id)
WHERE months_since_join >= 0
GROUP BY 1, 2, 3
