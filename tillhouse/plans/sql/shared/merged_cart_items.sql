-- The stored lines, with those of the feed's carts replaced.
SELECT cart_id, product_id, quantity, run_at AS inserted_at, run_at AS updated_at
FROM newest_cart_lines
UNION ALL
SELECT * FROM cart_items WHERE NOT EXISTS (SELECT 1 FROM cart_feed WHERE id = cart_id)
