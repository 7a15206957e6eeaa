WITH shipments AS (
    SELECT *,
           radians(home_location_lat) AS from_lat,
           radians(shipment_location_lat) AS to_lat,
           radians(shipment_location_long) - radians(home_location_long) AS east,
           CASE WHEN abs(home_location_lat) <= 90 AND abs(shipment_location_lat) <= 90
                 AND abs(home_location_long) <= 180 AND abs(shipment_location_long) <= 180
                THEN 6371 * acos(greatest(-1, least(1,
                    sin(from_lat) * sin(to_lat) + cos(from_lat) * cos(to_lat) * cos(east))))
           END AS km
    FROM raw_transactions LEFT JOIN raw_customers USING (customer_id)
    WHERE payment_status = 'Success'
)
SELECT home_location,
       CASE WHEN km < 25 THEN 'local' WHEN km < 500 THEN 'regional' WHEN km >= 500 THEN 'far' ELSE 'unknown'
       END AS band,
       count(*) AS order_count,
       count(*) FILTER (shipment_fee = 0) AS free_orders,
       avg(shipment_fee) AS mean_fee,
       avg(epoch_us(shipment_date_limit) - epoch_us(created_at)) / 3600e6 AS mean_hours_allowed
FROM shipments
GROUP BY 1, 2
