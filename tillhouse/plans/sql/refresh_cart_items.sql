SELECT * FROM refreshed_cart_items
