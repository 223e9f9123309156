WITH facts AS (
    SELECT i.* REPLACE (p.dim_passenger_key AS dim_passenger_key,
                        f.dim_flight_key AS dim_flight_key, a.dim_airport_key AS dim_airport_key)
    FROM fact_increment i
    LEFT JOIN next_dim_passengers p ON p.passenger_id = i.passenger_id
    LEFT JOIN next_dim_flights f ON f.flight_id = i.flight_id
    LEFT JOIN next_dim_airports a ON a.airport_id = i.airport_id
    LEFT JOIN prior_fact_bookings replaced ON replaced.booking_id = i.booking_id
    UNION ALL
    SELECT * FROM prior_fact_bookings ANTI JOIN fact_increment USING (booking_id)
)
SELECT facts.*, full_name, airline, airport_name
FROM facts
LEFT JOIN next_dim_passengers USING (dim_passenger_key, passenger_id)
LEFT JOIN next_dim_flights USING (dim_flight_key, flight_id)
LEFT JOIN next_dim_airports USING (dim_airport_key, airport_id)
