SELECT * FROM upserted_carts
