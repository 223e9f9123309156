SELECT b.* EXCLUDE (dim_passenger_key, dim_flight_key, dim_airport_key),
       p.dim_passenger_key, f.dim_flight_key, a.dim_airport_key,
       (p.dim_passenger_key IS DISTINCT FROM b.dim_passenger_key)::INT
       + (f.dim_flight_key IS DISTINCT FROM b.dim_flight_key)::INT
       + (a.dim_airport_key IS DISTINCT FROM b.dim_airport_key)::INT AS repaired_keys
FROM prior_fact_bookings b
LEFT JOIN prior_dim_passengers p ON p.passenger_id = b.passenger_id
LEFT JOIN prior_dim_flights f ON f.flight_id = b.flight_id
LEFT JOIN prior_dim_airports a ON a.airport_id = b.airport_id
