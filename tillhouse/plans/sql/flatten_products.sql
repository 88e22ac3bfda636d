SELECT * FROM product_records
