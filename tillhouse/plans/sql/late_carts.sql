SELECT sales_date, count(DISTINCT cart_id) AS orders,
       count(DISTINCT cart_id) FILTER (lag > 1) AS late_orders, max(lag)::INT AS max_lag_days,
       sum(line_revenue) AS revenue, sum(line_revenue) FILTER (lag > 1) AS late_revenue
FROM (SELECT *, timezone('UTC', inserted_at)::DATE - sales_date AS lag FROM sales_lines)
WHERE sales_date IS NOT NULL
GROUP BY sales_date
