SELECT booking_id, total_amount,
       sum(amount) AS item_total,
       item_total - coalesce(promo_amount, 0) + coalesce(shipment_fee, 0) AS expected_total,
       total_amount - expected_total AS difference
FROM {{marts/cart_items}}
GROUP BY booking_id, total_amount, promo_amount, shipment_fee
HAVING count(amount) = count(*) AND abs(difference) >= 1
