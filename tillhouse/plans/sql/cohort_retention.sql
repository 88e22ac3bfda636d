WITH placed AS (
    SELECT *, min(sales_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM sales_lines
    WHERE customer_id IS NOT NULL AND sales_month IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, sales_month)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(line_revenue) AS revenue
FROM placed
JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
