WITH firsts AS (
    SELECT booking_id, true AS is_first
    FROM {{reports/purchases}}
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at, booking_id) = 1
)
SELECT coalesce(promo_code, 'No_Promo') AS promo_code,
       count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(promo_amount), 0)::BIGINT AS discount_total,
       coalesce(sum(total_amount), 0)::BIGINT AS revenue,
       count(is_first) AS first_purchases
FROM raw_transactions LEFT JOIN firsts USING (booking_id)
WHERE payment_status = 'Success'
GROUP BY 1
