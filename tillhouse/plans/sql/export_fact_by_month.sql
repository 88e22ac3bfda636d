SELECT coalesce(strftime(sales_month, '%Y-%m'), 'unknown') AS sales_month, count(*) AS line_count,
       count(DISTINCT cart_id) AS orders, sum(line_revenue) AS revenue
FROM sales_lines
GROUP BY 1
