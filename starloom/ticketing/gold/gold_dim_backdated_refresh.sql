WITH written AS (
    SELECT coalesce(dim_passenger_key,
                    (SELECT greatest(max(dim_passenger_key), 0) FROM prior_dim_passengers)
                    + count(*) FILTER (dim_passenger_key IS NULL) OVER (ORDER BY s.passenger_id)
           ) AS dim_passenger_key,
           s.*, coalesce(created_at, TIMESTAMP '2025-01-01 06:00:00') AS created_at,
           TIMESTAMP '2025-01-01 06:00:00' AS updated_at
    FROM current_passengers s LEFT JOIN prior_dim_passengers d ON d.passenger_id = s.passenger_id
    WHERE s.ingested_at_silver > greatest(TIMESTAMP '2024-01-15', d.ingested_at_silver)
)
SELECT * FROM written
UNION ALL
SELECT * FROM prior_dim_passengers ANTI JOIN written USING (passenger_id)
