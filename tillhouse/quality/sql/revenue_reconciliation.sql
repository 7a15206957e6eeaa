WITH orders AS (
    SELECT booking_id, created_at, total_amount, shipment_fee, promo_amount,
           payment_status IS NOT DISTINCT FROM 'Success' AS paid, count(*) AS items, sum(amount) AS item_total
    FROM {{marts/cart_items}}
    WHERE created_at IS NOT NULL
    GROUP BY ALL
)
SELECT created_at::DATE AS sales_date,
       coalesce(sum(total_amount * items), 0)::BIGINT AS line_revenue,
       coalesce(sum(total_amount * (items - 1)), 0)::BIGINT AS repeated_amount,
       coalesce(sum(total_amount) FILTER (NOT paid), 0)::BIGINT AS unpaid_amount,
       coalesce(sum(shipment_fee) FILTER (paid), 0)::BIGINT AS shipping_fees,
       coalesce(sum(promo_amount) FILTER (paid), 0)::BIGINT AS promotions,
       coalesce(sum(item_total) FILTER (paid), 0) AS item_revenue,
       line_revenue - repeated_amount - unpaid_amount - shipping_fees + promotions - item_revenue AS unexplained
FROM orders
GROUP BY 1
