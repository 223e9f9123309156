SELECT DISTINCT booking_id, passenger_id, flight_id, airport_id, raw_amount AS amount,
                raw_date AS booking_date
FROM valid_bookings
