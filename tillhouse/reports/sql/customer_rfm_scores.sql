WITH buyers AS (
    SELECT customer_id,
           (max(max(created_at::DATE)) OVER () - max(created_at::DATE))::INT AS recency_days,
           count(*) AS frequency,
           coalesce(sum(total_amount), 0)::BIGINT AS monetary
    FROM {{reports/purchases}}
    GROUP BY 1
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
