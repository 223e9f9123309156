WITH routes AS (
    SELECT airline, origin, destination, min(1 + (landed_at >= '2024-07-01')::INT) AS route_run
    FROM bronze_flights
    WHERE airline IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
), keyed AS (
    SELECT row_number() OVER (ORDER BY route_run, airline, origin, destination) AS dim_route_key, *
    FROM routes
)
SELECT booking_id, b.flight_id, r.*
FROM current_bookings b
LEFT JOIN current_flights f ON f.flight_id = b.flight_id
LEFT JOIN keyed r ON r.airline = f.airline AND r.origin = f.origin AND r.destination = f.destination
