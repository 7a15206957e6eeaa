WITH purchases AS (
    SELECT *, created_at::DATE - lag(created_at::DATE) OVER (PARTITION BY customer_id ORDER BY created_at) AS gap
    FROM {{reports/purchases}}
), favourites AS (
    SELECT customer_id, payment_method AS favourite_method
    FROM purchases
    WHERE payment_method IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, payment_method) = 1
)
SELECT customer_id,
       count(booking_id) AS purchases,
       coalesce(sum(total_amount), 0)::BIGINT AS total_spent,
       min(created_at) AS first_purchase_at,
       max(created_at) AS last_purchase_at,
       median(gap)::DOUBLE AS median_gap_days,
       favourite_method
FROM raw_customers LEFT JOIN purchases USING (customer_id) LEFT JOIN favourites USING (customer_id)
GROUP BY customer_id, favourite_method
