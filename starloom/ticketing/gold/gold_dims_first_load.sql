WITH members AS (
    SELECT 'flights' AS dimension, flight_id AS natural_id, airline AS label, ingested_at_silver
    FROM current_flights
    UNION ALL
    SELECT 'passengers', passenger_id, full_name, ingested_at_silver FROM current_passengers
    UNION ALL
    SELECT 'airports', airport_id, airport_name, ingested_at_silver FROM current_airports
)
SELECT dimension, natural_id,
       row_number() OVER (PARTITION BY dimension ORDER BY natural_id) AS surrogate_key,
       label, ingested_at_silver, TIMESTAMP '2025-01-01 06:00:00' AS created_at,
       TIMESTAMP '2025-01-01 06:00:00' AS updated_at
FROM members WHERE ingested_at_silver > '1900-01-01'
