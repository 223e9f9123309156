SELECT line_id, booking_id, passenger_id, flight_id, airport_id, amount, booking_date,
       ingested_at_silver
FROM valid_bookings
