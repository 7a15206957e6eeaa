WITH proposed AS (
    SELECT DISTINCT lower(booking_id) AS booking_id,
           try_cast(regexp_replace(created_at, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) AS new_time,
           if(payment_status IN {{sources/missing_words}}, NULL, payment_status) AS new_status
    FROM transaction_export
    WHERE regexp_full_match(
        created_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?')
), agreed AS (
    SELECT * FROM proposed WHERE new_time IS NOT NULL QUALIFY count(*) OVER (PARTITION BY booking_id) = 1
)
SELECT booking_id,
       coalesce(new_time, created_at) AS created_at,
       if(new_time IS NULL, payment_status, new_status) AS payment_status,
       total_amount,
       new_time IS NOT NULL
           AND (new_time IS DISTINCT FROM created_at OR new_status IS DISTINCT FROM payment_status) AS changed
FROM raw_transactions LEFT JOIN agreed USING (booking_id)
