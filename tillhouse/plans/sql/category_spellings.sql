WITH spellings AS (
    SELECT category, lower(trim(category, ' ')) AS cleaned, count(*) AS product_count
    FROM products
    WHERE cleaned <> ''
    GROUP BY category
)
SELECT category, product_count,
       (SELECT sum(line_revenue) FROM sales_lines l WHERE l.category = s.category) AS revenue,
       (SELECT category FROM spellings o WHERE o.cleaned = s.cleaned
        ORDER BY product_count DESC, category LIMIT 1) AS usual_spelling
FROM spellings s
WHERE category <> usual_spelling
