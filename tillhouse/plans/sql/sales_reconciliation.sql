SELECT timezone('UTC', c.cart_date)::DATE AS sales_date,
       CASE WHEN c.id IS NULL THEN 'no_cart'
            WHEN p.id IS NULL THEN 'no_product'
            WHEN p.price IS NULL THEN 'no_price'
            WHEN i.quantity IS NULL THEN 'no_quantity' ELSE 'valued' END AS outcome,
       count(*) AS line_count, sum(i.quantity)::BIGINT AS units,
       sum(p.price::DECIMAL(23, 2) * i.quantity) FILTER (c.id IS NOT NULL) AS revenue
FROM cart_items i
LEFT JOIN carts c ON c.id = i.cart_id
LEFT JOIN products p ON p.id = i.product_id
GROUP BY 1, 2
