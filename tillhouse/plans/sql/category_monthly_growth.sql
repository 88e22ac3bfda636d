WITH monthly AS (
    SELECT sales_month, category, coalesce(sum(line_revenue), 0) AS revenue
    FROM sales_lines
    WHERE sales_month IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*,
       m.revenue / nullif(sum(m.revenue) OVER (PARTITION BY m.sales_month), 0) AS revenue_share,
       p.revenue AS previous_revenue,
       IF(p.revenue > 0, (m.revenue - p.revenue) / p.revenue, NULL) AS growth
FROM monthly m
LEFT JOIN monthly p
    ON p.category IS NOT DISTINCT FROM m.category
    AND p.sales_month = m.sales_month - INTERVAL 1 MONTH
