-- The clicks whose payload names a product.
SELECT *, try_cast(event_metadata ->> '$.product_id' AS BIGINT) AS product_id
FROM raw_clicks
WHERE regexp_full_match(event_metadata ->> '$.product_id', ' *[+-]?[0-9]+ *') AND product_id IS NOT NULL
