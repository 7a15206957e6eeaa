WITH stored AS (SELECT customer_id, gender, device_type, home_location FROM raw_customers),
changed AS (
    SELECT customer_id, gender, device_type, home_location FROM {{ingest/accepted_customers}}
    EXCEPT SELECT * FROM stored
)
SELECT customer_id, 1 AS version_no, gender, device_type, home_location, NULL::DATE AS valid_from,
       if(customer_id IN (SELECT customer_id FROM changed), DATE '2023-01-01', NULL) AS valid_to,
       customer_id NOT IN (SELECT customer_id FROM changed) AS is_current
FROM stored
UNION ALL
SELECT customer_id, if(customer_id IN (SELECT customer_id FROM stored), 2, 1),
       gender, device_type, home_location, DATE '2023-01-01', NULL, true
FROM changed
