WITH asked AS (
    SELECT delivery_id, unnest([
        {file_name: 'customers.csv',
         header: 'customer_id,first_name,last_name,username,email,gender,birthdate,device_type,device_id,'
             || 'device_version,home_location_lat,home_location_long,home_location,home_country,first_join_date'},
        {file_name: 'products.csv',
         header: 'id,gender,mastercategory,subcategory,articletype,basecolour,season,year,usage,'
             || 'productdisplayname'},
        {file_name: 'transactions.csv',
         header: 'created_at,customer_id,booking_id,session_id,product_metadata,payment_method,payment_status,'
             || 'promo_amount,promo_code,shipment_fee,shipment_date_limit,shipment_location_lat,'
             || 'shipment_location_long,total_amount'},
        {file_name: 'click_stream.csv',
         header: 'session_id,event_name,event_time,event_id,traffic_source,event_metadata'}
    ], recursive := true)
    FROM (SELECT DISTINCT delivery_id FROM landing_lines)
), checked AS (
    SELECT delivery_id, file_name,
           count(*) FILTER (line_no > 1 AND line <> '') AS record_count,
           CASE WHEN count(line) = 0 THEN 'missing'
                WHEN count(*) FILTER (line_no = 1 AND lower(line) = header) = 0 THEN 'bad_header'
                WHEN record_count = 0 THEN 'empty'
                ELSE 'ok' END AS status
    FROM asked LEFT JOIN landing_lines USING (delivery_id, file_name)
    GROUP BY delivery_id, file_name
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY delivery_id) AS delivery_ready FROM checked
