SELECT c.*, count(i.cart_id) AS line_count, sum(i.quantity)::BIGINT AS units
FROM upserted_carts c
LEFT JOIN refreshed_cart_items i ON i.cart_id = c.id
GROUP BY ALL
