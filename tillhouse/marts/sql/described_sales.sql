WITH catalogue AS (
    FROM {{ingest/load_products}}
    UNION ALL BY NAME
    FROM raw_products ANTI JOIN {{ingest/load_products}} accepted USING (id)
)
SELECT booking_id, item_no, sales_date, product_id, productdisplayname AS product_name, mastercategory AS category,
       customer_id, home_country, payment_status, quantity, allocated_amount
FROM {{marts/order_item_fact}} items
LEFT JOIN catalogue ON id = product_id
LEFT JOIN raw_customers USING (customer_id)
