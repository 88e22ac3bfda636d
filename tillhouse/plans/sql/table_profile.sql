WITH cells AS (
    SELECT 'products' AS table_name, *
    FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM products) ON *)
    UNION ALL
    SELECT 'customers', * FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM customers) ON *)
    UNION ALL
    SELECT 'carts', * FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM carts) ON *)
    UNION ALL
    SELECT 'cart_items', * FROM (UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] FROM cart_items) ON *)
)
SELECT c.table_name, column_name, count(value) AS row_count,
       count(value) - count(value[1]) AS null_count,
       count(*) FILTER (trim(value[1], ' ') = '') AS blank_count,
       count(*) FILTER (data_type = 'DOUBLE' AND NOT isfinite(try_cast(value[1] AS DOUBLE)))
           AS nonfinite_count,
       count(DISTINCT IF(data_type = 'DOUBLE' AND value[1] = '-0.0', '0.0', value[1]))
           AS distinct_count
FROM information_schema.columns c
LEFT JOIN cells ON cells.table_name = c.table_name AND name = column_name
WHERE c.table_name IN ('products', 'customers', 'carts', 'cart_items')
GROUP BY 1, 2
