WITH targets(target_table, source, stored_rows, watermark, max_surrogate_key) AS (
    SELECT 'prior_fact_bookings', 'bookings', count(*), (SELECT bookings FROM watermarks), NULL
    FROM prior_fact_bookings
    UNION ALL
    SELECT 'prior_dim_flights', 'flights', count(*), (SELECT flights FROM watermarks),
           coalesce(max(dim_flight_key), 0)
    FROM prior_dim_flights
    UNION ALL
    SELECT 'prior_dim_passengers', 'passengers', count(*), (SELECT passengers FROM watermarks),
           coalesce(max(dim_passenger_key), 0)
    FROM prior_dim_passengers
    UNION ALL
    SELECT 'prior_dim_airports', 'airports', count(*), (SELECT airports FROM watermarks),
           coalesce(max(dim_airport_key), 0)
    FROM prior_dim_airports
)
SELECT target_table, stored_rows, watermark, max_surrogate_key,
       count(*) FILTER (landed_at > watermark) AS pending_rows,
       count(*) FILTER (landed_at = watermark) AS boundary_rows,
       count(DISTINCT natural_id) FILTER (landed_at > watermark) AS pending_ids
FROM targets LEFT JOIN all_bronze ON source_name = source GROUP BY ALL
