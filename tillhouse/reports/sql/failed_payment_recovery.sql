SELECT failure.booking_id, failure.customer_id, failure.created_at AS failed_at,
       recovery.booking_id AS recovery_booking_id, recovery.created_at AS recovered_at,
       if(recovered_at IS NULL, NULL, recovery.payment_method IS DISTINCT FROM failure.payment_method)
           AS method_changed
FROM raw_transactions failure
LEFT JOIN {{reports/purchases}} recovery
       ON recovery.customer_id = failure.customer_id
      AND recovery.created_at > failure.created_at
      AND recovery.created_at <= failure.created_at + INTERVAL 24 HOUR
WHERE failure.payment_status = 'Failed'
QUALIFY row_number() OVER (PARTITION BY failure.booking_id ORDER BY recovery.created_at, recovery.booking_id) = 1
