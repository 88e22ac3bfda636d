SELECT * FROM upserted_customers
