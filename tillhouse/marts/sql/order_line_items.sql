SELECT booking_id, session_id, customer_id, created_at, product_id, quantity, item_price,
       payment_method, payment_status, promo_amount, promo_code, shipment_fee, shipment_date_limit,
       shipment_location_lat, shipment_location_long, total_amount
FROM {{marts/cart_items}}
