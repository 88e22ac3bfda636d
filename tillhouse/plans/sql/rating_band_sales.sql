SELECT category, IF(rating_rate BETWEEN 0 AND 5, floor(rating_rate), NULL)::INT AS stars,
       count(*) AS product_count, count(*) - count(product_id) AS unsold_products,
       sum(rating_count)::BIGINT AS votes, sum(units)::BIGINT AS units_sold, sum(earned) AS revenue
FROM products
LEFT JOIN (
    SELECT product_id, sum(quantity) AS units, sum(line_revenue) AS earned
    FROM sales_lines
    GROUP BY product_id
) ON id = product_id
GROUP BY 1, 2
