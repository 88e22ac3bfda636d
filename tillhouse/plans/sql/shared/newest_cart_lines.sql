-- The lines of each cart's last record.
SELECT id AS cart_id, cart_date, run_at, unnest(product_list, recursive := true)
FROM newest_carts
