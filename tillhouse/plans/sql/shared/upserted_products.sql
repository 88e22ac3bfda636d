-- The products table after the product feed.
SELECT * EXCLUDE (record_id)
FROM (
    SELECT * FROM products
    UNION ALL BY NAME
    SELECT * RENAME (run_at AS updated_at) FROM product_records WHERE id IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY record_id IS NULL, updated_at DESC, record_id DESC) = 1
