-- The cart items of paid orders, each with its catalogue row if there is one.
SELECT * FROM {{marts/cart_items}} LEFT JOIN raw_products ON id = product_id WHERE payment_status = 'Success'
