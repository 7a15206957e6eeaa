WITH labels AS (
    SELECT 'products' AS table_name, column_name, label
    FROM raw_products UNPIVOT (label FOR column_name IN (mastercategory, subcategory, articletype))
    UNION ALL
    SELECT 'customers', column_name, label
    FROM raw_customers UNPIVOT (label FOR column_name IN (gender, device_type))
    UNION ALL
    SELECT 'clicks', column_name, label
    FROM raw_clicks UNPIVOT (label FOR column_name IN (event_name, traffic_source))
    UNION ALL
    SELECT 'transactions', column_name, label
    FROM raw_transactions UNPIVOT (label FOR column_name IN (payment_method, payment_status, promo_code))
), spellings AS (
    SELECT *, count(*) AS row_count FROM labels GROUP BY ALL
)
SELECT *, first(label) OVER same_word AS usual_label
FROM spellings
WINDOW same_word AS (PARTITION BY table_name, column_name, lower(trim(label, ' ')) ORDER BY row_count DESC, label)
QUALIFY label <> usual_label
