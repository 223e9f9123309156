SELECT line_id, airport_id, passenger_id, flight_id, booking_id, amount, booking_date,
       b.ingested_at_silver AS bookings_ingested_at_silver,
       airline, origin, destination, flight_date,
       f.ingested_at_silver AS flights_ingested_at_silver,
       full_name, gender, nationality, email, phone,
       p.ingested_at_silver AS passengers_ingested_at_silver,
       airport_name, city, country, a.ingested_at_silver AS airports_ingested_at_silver
FROM valid_bookings b
JOIN current_flights f USING (flight_id)
JOIN current_passengers p USING (passenger_id)
JOIN current_airports a USING (airport_id)
