SELECT run_at, count(*) AS records, count(first_name) AS with_first_name, count(city) AS with_city,
       count(lat) AS with_lat
FROM user_records
GROUP BY run_at
