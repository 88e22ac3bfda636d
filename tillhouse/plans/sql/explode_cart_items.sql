SELECT record_id, (generate_subscripts(product_list, 1) - 1)::INT AS line_pos, run_at,
       id AS cart_id, unnest(product_list, recursive := true)
FROM cart_records
