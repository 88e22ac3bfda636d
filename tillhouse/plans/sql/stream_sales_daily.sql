SELECT timezone('UTC', cart_date)::DATE AS sales_date, count(DISTINCT cart_id) AS orders,
       sum(quantity)::BIGINT AS units_sold, sum(price::DECIMAL(23, 2) * quantity) AS revenue
FROM newest_cart_lines
JOIN products ON id = product_id
GROUP BY 1
