SELECT format('{}-{}', cart_id, product_id) AS line_id, count(*) AS lines
FROM sales_lines
GROUP BY 1
