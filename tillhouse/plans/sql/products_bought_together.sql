WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS carts
    FROM (SELECT DISTINCT cart_id, product_id FROM sales_lines)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_carts,
       a.carts AS carts_a, b.carts AS carts_b,
       count(*) / a.carts AS confidence_ab, count(*) / b.carts AS confidence_ba,
       count(*) * (SELECT count(DISTINCT cart_id) FROM baskets) / (a.carts * b.carts) AS lift
FROM baskets a
JOIN baskets b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.carts, b.carts
HAVING count(*) >= 5
