-- Cart lines whose cart and product are known, valued at the current price.
SELECT c.id AS cart_id, c.cart_date, c.customer_id, c.inserted_at, i.product_id, i.quantity,
       p.title, p.category, p.price, p.price::DECIMAL(23, 2) * i.quantity AS line_revenue,
       timezone('UTC', c.cart_date)::DATE AS sales_date,
       date_trunc('month', timezone('UTC', c.cart_date))::DATE AS sales_month
FROM cart_items i
JOIN carts c ON c.id = i.cart_id
JOIN products p ON p.id = i.product_id
