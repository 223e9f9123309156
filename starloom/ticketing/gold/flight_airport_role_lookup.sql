SELECT flight_id, origin, destination,
       o.dim_airport_key AS origin_airport_key, d.dim_airport_key AS destination_airport_key,
       o.country AS origin_country, d.country AS destination_country,
       o.country <> d.country AS is_international
FROM current_flights
LEFT JOIN prior_dim_airports o ON o.airport_id = origin
LEFT JOIN prior_dim_airports d ON d.airport_id = destination
