WITH seen AS (
    SELECT id, price, NULL AS run_at FROM products
    UNION ALL
    SELECT id, price, run_at
    FROM product_records
    WHERE id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY id, run_at)
),
changes AS (
    SELECT * FROM seen
    WINDOW in_turn AS (PARTITION BY id ORDER BY run_at NULLS FIRST)
    QUALIFY row_number() OVER in_turn = 1 OR price IS DISTINCT FROM lag(price) OVER in_turn
)
SELECT id AS product_id, row_number() OVER in_turn::INT AS version, price, run_at AS valid_from,
       lead(run_at) OVER in_turn AS valid_to
FROM changes
WINDOW in_turn AS (PARTITION BY id ORDER BY run_at NULLS FIRST)
