SELECT sales_month, count(DISTINCT cart_id) AS orders,
       count(DISTINCT cart_id) FILTER (lost) AS lost_orders,
       sum(line_revenue) AS revenue, sum(line_revenue) FILTER (lost) AS lost_revenue
FROM (
    SELECT *, NOT EXISTS (
        SELECT 1 FROM cart_feed WHERE id = cart_id AND run_at = (SELECT max(run_at) FROM cart_feed)
    ) AS lost
    FROM sales_lines
)
GROUP BY sales_month
