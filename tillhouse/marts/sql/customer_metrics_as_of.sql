SELECT m.* REPLACE (
    if(change_id IS NULL, gender, old_gender) AS gender,
    if(change_id IS NULL, device_type, old_device_type) AS device_type
)
FROM {{marts/daily_customer_metrics}} m
LEFT JOIN customer_changes c ON c.customer_id = m.customer_id AND c.changed_at::DATE > m.sales_date
QUALIFY row_number() OVER (PARTITION BY m.sales_date, m.customer_id ORDER BY changed_at, change_id) = 1
