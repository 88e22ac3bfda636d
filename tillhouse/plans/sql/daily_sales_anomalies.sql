SELECT *, IF(orders > usual_orders, 'spike', 'drop') AS direction
FROM (
    SELECT d.sales_date, d.orders, quantile_disc(e.orders, 0.5) AS usual_orders
    FROM daily_series d
    JOIN daily_series e ON d.sales_date - e.sales_date IN (7, 14, 21, 28, 35, 42, 49)
    GROUP BY 1, 2
    HAVING count(*) = 7
)
WHERE orders > 2 * usual_orders OR orders < usual_orders / 2
