WITH numbers AS (
    SELECT 'product_export' AS table_name, id AS cell FROM product_export
    UNION ALL SELECT 'customer_export', customer_id FROM customer_export
), uuids AS (
    SELECT 'transaction_export' AS table_name, booking_id AS cell FROM transaction_export
    UNION ALL SELECT 'click_export', event_id FROM click_export
), spelled AS (
    SELECT table_name,
           coalesce(try_cast(regexp_extract(cell, '^ *[+-]?[0-9]+ *$') AS BIGINT)::TEXT, nullif(cell, '')) AS key_value
    FROM numbers
    UNION ALL
    SELECT table_name,
           CASE WHEN cell IN {{sources/missing_words}} THEN NULL
                WHEN regexp_full_match(lower(cell), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN lower(cell)
                ELSE cell END
    FROM uuids
)
SELECT table_name, key_value, count(*) AS row_count
FROM spelled
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
