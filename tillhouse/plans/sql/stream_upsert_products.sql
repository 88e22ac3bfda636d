SELECT * FROM upserted_products
