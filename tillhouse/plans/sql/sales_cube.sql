SELECT grouping(sales_month) = 0 AS by_month, grouping(category) = 0 AS by_category,
       grouping(city) = 0 AS by_city, sales_month, category, city,
       count(DISTINCT cart_id) AS orders, count(DISTINCT customer_id) AS buyers,
       sum(quantity)::BIGINT AS units_sold, sum(line_revenue) AS revenue
FROM sales_lines
LEFT JOIN customers ON id = customer_id
GROUP BY CUBE (sales_month, category, city)
HAVING count(*) > 0
