SELECT cart_id, cart_date, customer_id, product_id, quantity
FROM cart_items
JOIN carts ON id = cart_id
