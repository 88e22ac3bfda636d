-- Orders and revenue of every day between the first and the last sale.
SELECT sales_date, count(DISTINCT cart_id) AS orders, coalesce(sum(line_revenue), 0) AS revenue
FROM (
    SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE
           AS sales_date
    FROM sales_lines
)
LEFT JOIN sales_lines USING (sales_date)
GROUP BY sales_date
