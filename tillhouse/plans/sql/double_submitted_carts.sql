SELECT id AS cart_id, customer_id, cart_date, lag(id) OVER alike AS previous_cart_id,
       len(lines) AS line_count
FROM carts
JOIN (
    SELECT cart_id, list([product_id, quantity] ORDER BY product_id, quantity) AS lines
    FROM cart_items
    GROUP BY cart_id
) contents ON contents.cart_id = id
WHERE customer_id IS NOT NULL AND cart_date IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, lines ORDER BY cart_date, id)
QUALIFY cart_date <= lag(cart_date) OVER alike + INTERVAL 600 SECOND
