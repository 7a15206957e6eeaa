SELECT booking_id, lag(booking_id) OVER alike AS repeats_booking_id, customer_id, total_amount,
       (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike)) / 1e6 AS seconds_apart
FROM {{reports/purchases}}
WINDOW alike AS (PARTITION BY customer_id, product_metadata, total_amount ORDER BY created_at, booking_id)
QUALIFY seconds_apart <= 60
