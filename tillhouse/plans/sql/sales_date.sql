SELECT id AS cart_id, cart_date, timezone('UTC', cart_date)::DATE AS sales_date FROM carts
