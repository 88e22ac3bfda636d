SELECT cart_id, product_id, quantity, title AS product_name, category, price FROM sales_lines
