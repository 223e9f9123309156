WITH untyped AS (
    SELECT 'amount' AS column_name, raw_amount AS raw_value, landed_at
    FROM typed_bookings WHERE amount IS NULL
    UNION ALL
    SELECT 'booking_date', raw_date, landed_at FROM typed_bookings WHERE booking_date IS NULL
    UNION ALL
    SELECT 'flight_date', raw_date, landed_at FROM typed_flights WHERE flight_date IS NULL
)
SELECT column_name, raw_value, count(*) AS failed_rows,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM untyped WHERE raw_value IS NOT NULL GROUP BY ALL
