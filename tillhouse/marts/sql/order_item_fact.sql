WITH weighed AS (
    SELECT *, if(max(amount) OVER (PARTITION BY booking_id) > 0, (greatest(amount, 0) * 10000)::HUGEINT, 1) AS weight
    FROM {{marts/cart_items}}
), running AS (
    SELECT *,
           total_amount * sum(weight) OVER (PARTITION BY booking_id ORDER BY item_no) AS scaled,
           sum(weight) OVER (PARTITION BY booking_id) AS whole
    FROM weighed
), floored AS (
    SELECT *, scaled // whole - if(scaled % whole < 0, 1, 0) AS reached FROM running
)
SELECT booking_id, item_no, created_at::DATE AS sales_date, customer_id, payment_status, product_id, quantity,
       amount AS item_amount,
       (reached - lag(reached, 1, 0) OVER (PARTITION BY booking_id ORDER BY item_no))::BIGINT AS allocated_amount
FROM floored
