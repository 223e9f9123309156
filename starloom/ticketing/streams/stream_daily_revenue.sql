SELECT airport_id, booking_date, count(*) AS bookings, sum(amount) AS revenue
FROM current_bookings GROUP BY ALL
