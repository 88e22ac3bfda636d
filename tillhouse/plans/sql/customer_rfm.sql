SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_id, (max(max(sales_date)) OVER () - max(sales_date))::INT AS recency_days,
           count(DISTINCT cart_id) AS orders, coalesce(sum(line_revenue), 0) AS revenue
    FROM sales_lines
    WHERE customer_id IS NOT NULL AND sales_date IS NOT NULL
    GROUP BY customer_id
)
