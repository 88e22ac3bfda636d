WITH records AS (
    SELECT 'products' AS table_name, run_at, id, record_id FROM product_feed
    UNION SELECT 'customers', run_at, id, record_id FROM user_feed
    UNION SELECT 'carts', run_at, id, record_id FROM cart_feed
),
known AS (
    SELECT 'products' AS table_name, id, true AS is_stored FROM products
    UNION ALL SELECT 'customers', id, true FROM customers
    UNION ALL SELECT 'carts', id, true FROM carts
),
fates AS (
    SELECT run_at, table_name,
           CASE WHEN id IS NULL THEN 'rejected'
                WHEN row_number() OVER (PARTITION BY table_name, id, run_at) > 1 THEN 'superseded'
                WHEN is_stored OR rank() OVER (PARTITION BY table_name, id ORDER BY run_at) > 1
                    THEN 'updated'
                ELSE 'inserted' END AS fate
    FROM records
    LEFT JOIN known USING (table_name, id)
    UNION ALL
    SELECT run_at, 'cart_items', IF(id IS NULL, 'rejected', 'inserted')
    FROM (SELECT run_at, id, unnest(product_list) FROM cart_records)
    UNION ALL
    SELECT DISTINCT run_at, unnest(['products', 'customers', 'carts', 'cart_items']), NULL
    FROM records
)
SELECT run_at, table_name, count(fate) AS batch_rows,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'superseded') AS superseded,
       count(*) FILTER (fate = 'inserted') AS inserted,
       count(*) FILTER (fate = 'updated') AS updated
FROM fates
GROUP BY 1, 2
