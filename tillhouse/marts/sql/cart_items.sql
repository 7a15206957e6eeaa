-- Every element of every array cart, with its order's columns and its typed fields.
WITH elements AS (
    SELECT *, unnest(cart) AS item, generate_subscripts(cart, 1)::INT AS item_no
    FROM (
        SELECT *, json_extract(product_metadata, '$[*]') AS cart
        FROM raw_transactions
        WHERE json_type(product_metadata) = 'ARRAY'
    )
), texts AS (
    SELECT * EXCLUDE (cart, item, product_metadata),
           item ->> '$.product_id' AS product_text,
           item ->> '$.quantity' AS quantity_text,
           item ->> '$.item_price' AS price_text
    FROM elements
)
SELECT *,
       try_cast(regexp_extract(product_text, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS product_id,
       try_cast(regexp_extract(quantity_text, '^ *[+-]?[0-9]+ *$') AS INT) AS quantity,
       try_cast(regexp_extract(price_text, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') AS DECIMAL(18, 4)) AS item_price,
       quantity * item_price::DECIMAL(38, 4) AS amount,
       (product_text IS NOT NULL AND product_id IS NULL)
           OR (quantity_text IS NOT NULL AND quantity IS NULL)
           OR (price_text IS NOT NULL AND item_price IS NULL) AS malformed
FROM texts
