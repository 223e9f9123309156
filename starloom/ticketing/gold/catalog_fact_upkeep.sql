WITH repaired AS (
    SELECT b.* EXCLUDE (dim_passenger_key, dim_flight_key, dim_airport_key),
           p.dim_passenger_key, f.dim_flight_key, a.dim_airport_key
    FROM next_fact_bookings b
    LEFT JOIN prior_dim_passengers p ON p.passenger_id = b.passenger_id
    LEFT JOIN prior_dim_flights f ON f.flight_id = b.flight_id
    LEFT JOIN prior_dim_airports a ON a.airport_id = b.airport_id
), stages AS (
    SELECT 'published' AS stage, * FROM prior_fact_bookings
    UNION ALL SELECT 'loaded', * FROM next_fact_bookings
    UNION ALL SELECT unnest(['repaired', 'compacted']), * FROM repaired
)
SELECT stage, booking_date, count(*) AS fact_rows, count(DISTINCT booking_id) AS bookings,
       count(dim_passenger_key & dim_flight_key & dim_airport_key) AS fully_keyed_rows,
       sum(amount) AS total_amount
FROM stages GROUP BY ALL
