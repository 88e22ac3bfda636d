-- Each record of the product feed once, flattened.
SELECT DISTINCT record_id, run_at, id, title, price, description, category, image,
       rating.rate AS rating_rate, rating.count AS rating_count
FROM product_feed
