SELECT booking_id,
       CASE sign(c.amount) WHEN 1 THEN 'active' WHEN 0 THEN 'cancelled' WHEN -1 THEN 'refunded'
                           ELSE 'unpriced' END AS status,
       sold.landed_at AS first_landed_at, c.landed_at AS last_landed_at,
       sold.amount AS first_amount, c.amount AS current_amount,
       c.flight_id IS DISTINCT FROM sold.flight_id AS flight_changed
FROM current_bookings c JOIN (
    SELECT * FROM valid_bookings
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at, line_id) = 1
) sold USING (booking_id)
