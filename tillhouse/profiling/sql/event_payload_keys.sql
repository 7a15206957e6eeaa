WITH fields AS (
    SELECT event_name, event_time::DATE AS day, field.key AS field_name, field.type
    FROM raw_clicks, json_each(event_metadata) AS field
    WHERE json_type(event_metadata) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY event_id, field.key ORDER BY field.id DESC) = 1
)
SELECT event_name, field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS value_type,
       count(*) AS click_count, min(day) AS first_date, max(day) AS last_date
FROM fields
GROUP BY ALL
