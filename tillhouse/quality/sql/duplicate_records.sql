SELECT 'product_export' AS table_name, id AS key_text, copies
FROM (SELECT *, count(*) AS copies FROM product_export GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'customer_export', customer_id, copies
FROM (SELECT *, count(*) AS copies FROM customer_export GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'transaction_export', booking_id, copies
FROM (SELECT *, count(*) AS copies FROM transaction_export GROUP BY ALL) WHERE copies > 1
UNION ALL
SELECT 'click_export', event_id, copies
FROM (SELECT *, count(*) AS copies FROM click_export GROUP BY ALL) WHERE copies > 1
