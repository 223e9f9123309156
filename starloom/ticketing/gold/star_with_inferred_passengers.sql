-- Keys are issued in four steps: in each of the two runs, first to records, then to placeholders.
WITH mentions(passenger_id, landed_at, step) AS (
    SELECT passenger_id, landed_at, 1 FROM bronze_passengers WHERE passenger_id IS NOT NULL
    UNION ALL SELECT passenger_id, landed_at, 2 FROM valid_bookings
), members AS (
    SELECT passenger_id, row_number() OVER (
               ORDER BY min(step + if(landed_at >= '2024-07-01', 2, 0)), passenger_id
           ) AS dim_passenger_key
    FROM mentions WHERE landed_at > '1900-01-01' GROUP BY passenger_id
)
SELECT booking_id, b.passenger_id, dim_passenger_key, full_name,
       p.passenger_id IS NULL AS is_placeholder
FROM current_bookings b JOIN members USING (passenger_id)
LEFT JOIN current_passengers p
  ON p.passenger_id = b.passenger_id AND p.ingested_at_silver > '1900-01-01'
WHERE b.landed_at > '1900-01-01'
