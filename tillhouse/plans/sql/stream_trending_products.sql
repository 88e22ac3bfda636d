SELECT window_start,
       row_number() OVER (
           PARTITION BY window_start ORDER BY count(DISTINCT id) DESC, product_id)::INT AS place,
       product_id, count(DISTINCT id) AS cart_count
FROM (
    SELECT id, product_id,
           to_timestamp(21600 * (floor(epoch(cart_date) / 21600) - unnest([0, 1, 2, 3])))
               AS window_start
    FROM (SELECT id, cart_date, unnest(product_list, recursive := true) FROM cart_records)
    WHERE id IS NOT NULL AND cart_date IS NOT NULL AND product_id IS NOT NULL
)
GROUP BY window_start, product_id
QUALIFY place <= 5
