SELECT airline, date_trunc('month', booking_date)::DATE AS booking_month, count(*) AS bookings,
       count(DISTINCT passenger_id) AS passengers, sum(amount) AS revenue,
       avg(amount) AS average_amount
FROM current_bookings LEFT JOIN current_flights USING (flight_id) GROUP BY ALL
