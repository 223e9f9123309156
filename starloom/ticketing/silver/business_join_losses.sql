SELECT
    CASE WHEN flight_id IS NULL THEN 'null'
         WHEN flight_id IN (SELECT flight_id FROM bronze_flights) THEN 'found'
         ELSE 'unknown' END AS flight_status,
    CASE WHEN passenger_id IS NULL THEN 'null'
         WHEN passenger_id IN (SELECT passenger_id FROM bronze_passengers) THEN 'found'
         ELSE 'unknown' END AS passenger_status,
    CASE WHEN airport_id IS NULL THEN 'null'
         WHEN airport_id IN (SELECT airport_id FROM bronze_airports) THEN 'found'
         ELSE 'unknown' END AS airport_status,
    count(*) AS booking_rows, count(DISTINCT booking_id) AS bookings, sum(amount) AS total_amount
FROM valid_bookings GROUP BY 1, 2, 3
