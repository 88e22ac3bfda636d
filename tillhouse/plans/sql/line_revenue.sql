SELECT cart_id, product_id, price, quantity, line_revenue FROM sales_lines
