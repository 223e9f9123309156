SELECT booking_id, amount, booking_date, b.ingested_at_silver,
       b.airport_id, b.flight_id, b.passenger_id, dim_passenger_key, dim_flight_key, dim_airport_key
FROM valid_bookings b
LEFT JOIN prior_dim_passengers USING (passenger_id)
LEFT JOIN prior_dim_flights USING (flight_id)
LEFT JOIN prior_dim_airports USING (airport_id)
WHERE landed_at > (SELECT bookings FROM watermarks)
