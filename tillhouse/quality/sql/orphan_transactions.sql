WITH known AS (
    SELECT customer_id FROM raw_customers
    UNION SELECT try_cast(regexp_extract(customer_id, '^ *[+-]?[0-9]+ *$') AS BIGINT) FROM customer_export
), incoming AS (
    SELECT booking_id, try_cast(customer_id AS BIGINT) AS customer_id, created_at
    FROM transaction_export
    WHERE regexp_full_match(customer_id, ' *[+-]?[0-9]+ *')
)
SELECT * FROM incoming ANTI JOIN known USING (customer_id) WHERE customer_id IS NOT NULL
