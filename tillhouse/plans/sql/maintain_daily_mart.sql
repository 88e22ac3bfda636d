SELECT timezone('UTC', c.cart_date)::DATE AS sales_date, count(DISTINCT c.id) AS orders,
       sum(i.quantity)::BIGINT AS units_sold, sum(p.price::DECIMAL(23, 2) * i.quantity) AS revenue
FROM merged_cart_items i
JOIN upserted_carts c ON c.id = i.cart_id
JOIN upserted_products p ON p.id = i.product_id
GROUP BY 1
