-- The carts table after the cart feed.
SELECT id, n.customer_id, n.cart_date, coalesce(c.inserted_at, n.first_run_at) AS inserted_at,
       n.run_at AS updated_at
FROM newest_carts n
LEFT JOIN carts c USING (id)
UNION ALL
SELECT * FROM carts ANTI JOIN newest_carts USING (id)
