SELECT table_name, updated_at, count(*) AS row_count
FROM (
    SELECT 'products' AS table_name, updated_at FROM upserted_products
    UNION ALL SELECT 'customers', updated_at FROM upserted_customers
    UNION ALL SELECT 'carts', updated_at FROM upserted_carts
    UNION ALL SELECT 'cart_items', updated_at FROM refreshed_cart_items
)
GROUP BY 1, 2
