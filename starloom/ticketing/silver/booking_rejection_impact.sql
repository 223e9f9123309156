SELECT DISTINCT r.line_id, r.booking_id, r.landed_at,
       CASE WHEN r.booking_id IS NULL THEN 'untraceable'
            WHEN c.booking_id IS NULL THEN 'booking_lost'
            WHEN (r.landed_at, r.line_id) > (c.landed_at, c.line_id) THEN 'amendment_lost'
            ELSE 'superseded' END AS impact,
       c.passenger_id AS suggested_passenger_id
FROM bronze_bookings r LEFT JOIN current_bookings c ON c.booking_id = r.booking_id
WHERE r.booking_id IS NULL OR r.passenger_id IS NULL
