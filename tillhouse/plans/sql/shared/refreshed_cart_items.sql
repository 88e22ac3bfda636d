-- The lines of the cart feed's latest run.
SELECT id AS cart_id, unnest(product_list, recursive := true),
       run_at AS inserted_at, run_at AS updated_at
FROM cart_records
WHERE id IS NOT NULL AND run_at = (SELECT max(run_at) FROM cart_feed)
