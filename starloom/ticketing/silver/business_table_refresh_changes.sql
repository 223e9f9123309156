WITH old_table AS (
    SELECT line_id FROM valid_bookings
    WHERE landed_at < '2024-12-01'
      AND flight_id IN (SELECT flight_id FROM bronze_flights WHERE landed_at < '2024-12-01')
      AND airport_id IN (SELECT airport_id FROM bronze_airports WHERE landed_at < '2024-12-01')
      AND passenger_id IN (
          SELECT passenger_id FROM bronze_passengers WHERE landed_at < '2024-12-01'
      )
), new_table AS (
    SELECT line_id, booking_id,
           CASE WHEN landed_at >= '2024-12-01' THEN 'new'
                WHEN line_id NOT IN (SELECT line_id FROM old_table) THEN 'unblocked'
                WHEN greatest(f.ingested_at_silver, p.ingested_at_silver, a.ingested_at_silver)
                     >= '2024-12-01' THEN 'restamped' END AS change_type,
           airline, full_name, airport_name
    FROM valid_bookings
    JOIN current_flights f USING (flight_id)
    JOIN current_passengers p USING (passenger_id)
    JOIN current_airports a USING (airport_id)
)
SELECT DISTINCT * FROM new_table WHERE change_type IS NOT NULL
