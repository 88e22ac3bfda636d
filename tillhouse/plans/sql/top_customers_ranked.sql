SELECT row_number() OVER (ORDER BY sum(line_revenue) DESC, customer_id)::INT AS place,
       customer_id, any_value(username) AS username, count(DISTINCT cart_id) AS orders,
       sum(line_revenue) AS total_revenue
FROM sales_lines
LEFT JOIN customers ON id = customer_id
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING total_revenue IS NOT NULL
QUALIFY place <= 100
