WITH accepted AS (FROM {{ingest/accepted_customers}})
SELECT * FROM accepted
UNION ALL
SELECT * FROM raw_customers ANTI JOIN accepted USING (customer_id)
