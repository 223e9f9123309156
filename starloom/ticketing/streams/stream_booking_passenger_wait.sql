WITH arrivals AS (
    SELECT passenger_id, min(landed_at) AS arrival FROM bronze_passengers GROUP BY ALL
)
SELECT DISTINCT line_id, booking_id, passenger_id,
       CASE WHEN arrival <= landed_at THEN 'ready'
            WHEN arrival <= landed_at + INTERVAL 168 HOURS THEN 'waited'
            ELSE 'expired' END AS outcome,
       CASE outcome WHEN 'ready' THEN landed_at WHEN 'waited' THEN arrival END AS released_at
FROM valid_bookings LEFT JOIN arrivals USING (passenger_id)
