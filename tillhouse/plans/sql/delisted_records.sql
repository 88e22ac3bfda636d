WITH listings AS (
    SELECT 'products' AS resource, id, run_at FROM product_feed
    UNION SELECT 'users', id, run_at FROM user_feed
    UNION SELECT 'carts', id, run_at FROM cart_feed
),
spans AS (
    SELECT resource, id, min(run_at) AS first_run_at, max(run_at) AS last_run_at,
           count(*) AS runs_listed
    FROM listings
    WHERE id IS NOT NULL
    GROUP BY 1, 2
)
SELECT s.*, count(*) AS runs_missed
FROM spans s
JOIN (SELECT DISTINCT resource, run_at FROM listings) r
    ON r.resource = s.resource AND r.run_at > s.last_run_at
GROUP BY ALL
