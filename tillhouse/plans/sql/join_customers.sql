SELECT cart_id, product_id, customer_id, username, city
FROM sales_lines
LEFT JOIN customers ON id = customer_id
