WITH runs AS (
    SELECT run_at, row_number() OVER (ORDER BY run_at) AS nth FROM cart_feed GROUP BY run_at
),
entries AS (
    SELECT nth, id AS cart_id, product_id, sum(quantity)::BIGINT AS quantity, true AS present
    FROM (SELECT run_at, id, unnest(product_list, recursive := true) FROM cart_records)
    JOIN runs USING (run_at)
    WHERE id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT run_at, cart_id, product_id,
       CASE WHEN earlier.present IS NULL THEN 'added'
            WHEN later.present IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       earlier.quantity AS old_quantity, later.quantity AS new_quantity
FROM entries later
FULL JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM entries) earlier USING (nth, cart_id, product_id)
JOIN runs USING (nth)
WHERE nth > 1 AND (change_type <> 'changed' OR old_quantity IS DISTINCT FROM new_quantity)
