SELECT * FROM merged_cart_items
