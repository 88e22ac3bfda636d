WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM sales_lines WHERE customer_id IS NOT NULL)
    QUALIFY buyers >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM bought a
JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING 5 * count(*) >= 2 * (a.buyers + b.buyers - count(*))
