WITH favourites AS (
    SELECT passenger_id, airline AS top_airline
    FROM current_bookings JOIN current_flights USING (flight_id)
    WHERE airline IS NOT NULL GROUP BY passenger_id, airline
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY count(*) DESC, airline) = 1
)
SELECT passenger_id, nationality, count(booking_id) AS bookings, sum(amount) AS total_amount,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date, top_airline
FROM current_passengers
LEFT JOIN current_bookings USING (passenger_id)
LEFT JOIN favourites USING (passenger_id)
GROUP BY ALL
