SELECT 'orphan_lines' AS problem, cart_id, NULL::BIGINT AS ref_id, count(*) AS row_count
FROM cart_items ANTI JOIN carts ON id = cart_id
GROUP BY cart_id
UNION ALL
SELECT 'cart_without_lines', id, NULL, 1 FROM carts ANTI JOIN cart_items ON id = cart_id
UNION ALL
SELECT 'unknown_customer', carts.id, customer_id, 1
FROM carts ANTI JOIN customers ON customers.id = customer_id
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'unknown_product', cart_id, product_id, count(*)
FROM cart_items ANTI JOIN products ON id = product_id
GROUP BY cart_id, product_id
UNION ALL
SELECT 'repeated_line', cart_id, product_id, count(*)
FROM cart_items
GROUP BY cart_id, product_id
HAVING count(product_id) > 1
