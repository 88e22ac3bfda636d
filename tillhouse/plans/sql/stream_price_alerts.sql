SELECT record_id, id AS product_id, run_at,
       lag(price) OVER (PARTITION BY id ORDER BY run_at NULLS FIRST, record_id) AS old_price,
       price AS new_price
FROM (SELECT id, price FROM products UNION ALL BY NAME SELECT * FROM product_records)
WHERE id IS NOT NULL AND price IS NOT NULL
QUALIFY old_price > 0 AND 5 * abs(new_price - old_price) >= old_price
