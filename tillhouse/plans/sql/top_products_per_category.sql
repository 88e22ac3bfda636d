SELECT sales_month, category,
       row_number() OVER (
           PARTITION BY sales_month, category ORDER BY sum(line_revenue) DESC, product_id)::INT
           AS place,
       product_id, title AS product_name, sum(quantity)::BIGINT AS units_sold,
       sum(line_revenue) AS revenue
FROM sales_lines
WHERE sales_month IS NOT NULL
GROUP BY sales_month, category, product_id, title
HAVING revenue IS NOT NULL
QUALIFY place <= 10
