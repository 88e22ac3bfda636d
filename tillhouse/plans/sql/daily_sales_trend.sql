SELECT d.*,
       (SELECT sum(revenue) FROM daily_series e
        WHERE e.sales_date BETWEEN d.sales_date - 6 AND d.sales_date) AS revenue_7d,
       (SELECT sum(revenue) FROM daily_series e
        WHERE year(e.sales_date) = year(d.sales_date) AND e.sales_date <= d.sales_date)
           AS revenue_ytd,
       (SELECT revenue FROM daily_series e WHERE e.sales_date = d.sales_date - 364)
           AS revenue_year_ago
FROM daily_series d
