WITH lines AS (
    SELECT 'before' AS phase, sales_date, category, customer_id, line_revenue
    FROM sales_lines
    UNION ALL
    SELECT 'after', timezone('UTC', c.cart_date)::DATE, p.category, c.customer_id,
           p.price::DECIMAL(23, 2) * i.quantity
    FROM refreshed_cart_items i
    JOIN upserted_carts c ON c.id = i.cart_id
    JOIN upserted_products p ON p.id = i.product_id
),
totals AS (
    SELECT phase, sum(line_revenue) AS revenue,
           [count(*), count(DISTINCT [sales_date]), count(DISTINCT [category]),
            count(DISTINCT [customer_id])] AS row_counts
    FROM lines
    GROUP BY phase
)
SELECT phase,
       unnest(['fact_sales_line', 'mart_sales_daily', 'mart_sales_by_category',
               'mart_top_customers']) AS view_name,
       unnest(coalesce(row_counts, [0, 0, 0, 0])) AS row_count, revenue
FROM (VALUES ('before'), ('after')) phases (phase)
LEFT JOIN totals USING (phase)
