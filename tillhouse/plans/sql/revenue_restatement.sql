SELECT sales_date, sum(was) AS old_revenue, sum(becomes) AS new_revenue,
       sum(IF(is_stored, becomes - was, 0)) AS price_effect,
       sum(IF(is_stored, 0, becomes)) AS new_product_effect
FROM (
    SELECT timezone('UTC', c.cart_date)::DATE AS sales_date, p.id IS NOT NULL AS is_stored,
           coalesce(p.price::DECIMAL(23, 2) * i.quantity, 0) AS was,
           coalesce(u.price::DECIMAL(23, 2) * i.quantity, 0) AS becomes
    FROM cart_items i
    JOIN carts c ON c.id = i.cart_id
    JOIN upserted_products u ON u.id = i.product_id
    LEFT JOIN products p ON p.id = i.product_id
)
GROUP BY sales_date
