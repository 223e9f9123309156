SELECT CASE grouping(country, city, a.airport_id)
            WHEN 0 THEN 'airport' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'all'
       END AS geo_level,
       country, city, a.airport_id, count(*) AS fact_rows, sum(amount) AS revenue
FROM prior_fact_bookings LEFT JOIN prior_dim_airports a USING (dim_airport_key)
GROUP BY ROLLUP (country, city, a.airport_id) HAVING count(*) > 0
