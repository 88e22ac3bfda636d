SELECT timezone('UTC', cart_date)::DATE AS sales_date, count(*) AS line_count,
       count(*) - count(sale_price) AS unpriced_lines,
       sum(sale_price::DECIMAL(23, 2) * quantity) AS sale_revenue,
       sum(current_price::DECIMAL(23, 2) * quantity) AS current_revenue
FROM (
    SELECT l.cart_date, l.quantity, u.price AS current_price,
           IF(r.id IS NULL, p.price, r.price) AS sale_price
    FROM newest_cart_lines l
    JOIN upserted_products u ON u.id = l.product_id
    LEFT JOIN products p ON p.id = l.product_id
    ASOF LEFT JOIN (
        SELECT * FROM product_records
        QUALIFY record_id = max(record_id) OVER (PARTITION BY id, run_at)
    ) r ON r.id = l.product_id AND r.run_at <= l.cart_date
    WHERE l.cart_date IS NOT NULL
)
GROUP BY 1
