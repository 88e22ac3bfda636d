SELECT sales_month, count(*) AS orders, avg(value) AS mean_value,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_value,
       list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90_value, max(value) AS max_value
FROM (SELECT sales_month, sum(line_revenue) AS value FROM sales_lines GROUP BY cart_id, sales_month)
WHERE sales_month IS NOT NULL AND value IS NOT NULL
GROUP BY sales_month
