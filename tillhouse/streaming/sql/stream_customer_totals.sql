WITH latest AS (
    SELECT customer_id, created_at AS last_order_at, booking_id AS last_booking_id, payment_status AS last_status
    FROM raw_transactions
    WHERE created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, booking_id DESC) = 1
), totals AS (
    SELECT customer_id, count(*) AS order_count,
           count(*) FILTER (payment_status = 'Success') AS paid_orders,
           coalesce(sum(total_amount) FILTER (payment_status = 'Success'), 0)::BIGINT AS total_spent
    FROM raw_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY 1
)
SELECT * FROM totals LEFT JOIN latest USING (customer_id)
