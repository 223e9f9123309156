SELECT booking_id, b.flight_id, k.airline AS known_airline, k.flight_date AS known_flight_date,
       k.landed_at AS known_landed_at, c.flight_date AS current_flight_date,
       (c.flight_date - k.flight_date)::INT AS days_moved
FROM current_bookings b
LEFT JOIN current_flights c ON c.flight_id = b.flight_id
LEFT JOIN typed_flights k ON k.flight_id = b.flight_id AND k.landed_at <= b.landed_at
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY k.landed_at DESC, k.line_id DESC) = 1
