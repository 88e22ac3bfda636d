-- A few totals of each stored table.
SELECT 'products' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       coalesce(sum(length(concat(title, description, category, image))), 0)::BIGINT AS text_chars,
       max(updated_at) AS last_updated_at
FROM products
UNION ALL
SELECT 'customers', count(*), count(DISTINCT id),
       coalesce(sum(length(concat(
           email, username, first_name, last_name, city, street, zipcode, phone))), 0)::BIGINT,
       max(updated_at)
FROM customers
UNION ALL
SELECT 'carts', count(*), count(DISTINCT id), 0, max(updated_at) FROM carts
UNION ALL
SELECT 'cart_items', count(*), count(DISTINCT cart_id), 0, max(updated_at) FROM cart_items
