SELECT product_id, count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       count(gap) AS gap_count, avg(gap) AS mean_gap_days,
       list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2]::INT AS median_gap_days
FROM (
    SELECT *, sales_date - lag(sales_date) OVER (
        PARTITION BY customer_id, product_id ORDER BY sales_date) AS gap
    FROM (SELECT DISTINCT customer_id, product_id, sales_date FROM sales_lines WHERE quantity > 0)
    WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL
)
GROUP BY product_id
