SELECT row_number() OVER (ORDER BY created_at NULLS LAST, booking_id) - 1 AS row_position,
       booking_id, session_id, customer_id, created_at
FROM raw_transactions
QUALIFY row_position IN (0, 1, 2, 3, 4, 50301, count(*) OVER () // 2)
