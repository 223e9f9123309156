WITH arrivals AS (
    SELECT source_name, natural_id,
           min(1 + (landed_at >= '2024-07-01')::INT + (landed_at >= '2024-12-01')::INT) AS run
    FROM all_bronze WHERE natural_id IS NOT NULL AND landed_at > '1900-01-01' GROUP BY ALL
), members AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY run, natural_id) AS key
    FROM arrivals
), bookings AS (
    SELECT *, 1 + (landed_at >= '2024-07-01')::INT + (landed_at >= '2024-12-01')::INT AS run
    FROM current_bookings WHERE landed_at > '1900-01-01'
)
SELECT booking_id, amount, booking_date, b.ingested_at_silver,
       b.airport_id, b.flight_id, b.passenger_id,
       p.key AS dim_passenger_key, f.key AS dim_flight_key, a.key AS dim_airport_key,
       b.run AS load_run, full_name, airline, airport_name
FROM bookings b
LEFT JOIN members p
       ON p.source_name = 'passengers' AND p.natural_id = b.passenger_id AND p.run <= b.run
LEFT JOIN members f ON f.source_name = 'flights' AND f.natural_id = b.flight_id AND f.run <= b.run
LEFT JOIN members a ON a.source_name = 'airports' AND a.natural_id = b.airport_id AND a.run <= b.run
LEFT JOIN current_passengers cp ON cp.passenger_id = p.natural_id
LEFT JOIN current_flights cf ON cf.flight_id = f.natural_id
LEFT JOIN current_airports ca ON ca.airport_id = a.natural_id
