SELECT id, n.customer_id AS user_id, n.cart_date,
       coalesce(c.inserted_at, n.first_run_at) AS inserted_at, n.run_at AS updated_at
FROM newest_carts n
LEFT JOIN carts_legacy c USING (id)
UNION ALL
SELECT * FROM carts_legacy ANTI JOIN newest_carts USING (id)
