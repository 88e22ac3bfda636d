SELECT product_id, place, revenue, so_far / total AS cumulative_share,
       CASE WHEN (so_far - revenue) * 5 < total * 4 THEN 'A'
            WHEN (so_far - revenue) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranked AS place, sum(revenue) OVER ranked AS so_far,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(line_revenue) AS revenue FROM sales_lines GROUP BY product_id)
    WHERE revenue > 0
    WINDOW ranked AS (ORDER BY revenue DESC, product_id)
)
