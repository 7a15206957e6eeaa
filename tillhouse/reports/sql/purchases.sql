-- The paid orders that have a customer and a time.
SELECT * FROM raw_transactions
WHERE payment_status = 'Success' AND customer_id IS NOT NULL AND created_at IS NOT NULL
