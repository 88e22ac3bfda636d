SELECT customer_id, min(cart_date) AS session_start, max(cart_date) AS session_end,
       count(*) AS cart_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY cart_date) AS visit
    FROM (
        SELECT *, cart_date > INTERVAL 30 MINUTE + lag(cart_date) OVER (
            PARTITION BY customer_id ORDER BY cart_date) AS opens
        FROM carts
        WHERE customer_id IS NOT NULL AND cart_date IS NOT NULL
    )
)
GROUP BY customer_id, visit
