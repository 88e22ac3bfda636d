SELECT (floor(lat * 2) / 2)::DECIMAL(4, 1) AS cell_lat,
       (floor(lng * 2) / 2)::DECIMAL(4, 1) AS cell_lng,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT cart_id) AS orders,
       sum(line_revenue) AS revenue
FROM sales_lines
LEFT JOIN customers ON id = customer_id AND abs(lat) <= 90 AND abs(lng) <= 180
GROUP BY 1, 2
