WITH early AS (
    SELECT * EXCLUDE (line_id, rescued_data, landed_at), landed_at AS ingested_at_silver
    FROM bronze_passengers
    WHERE passenger_id IS NOT NULL
      AND landed_at > (SELECT passengers FROM watermarks) AND landed_at < '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY landed_at DESC, line_id DESC) = 1
), first_run AS (
    SELECT coalesce(dim_passenger_key,
                    (SELECT greatest(max(dim_passenger_key), 0) FROM prior_dim_passengers)
                    + count(*) FILTER (dim_passenger_key IS NULL) OVER (ORDER BY s.passenger_id)
           ) AS dim_passenger_key,
           s.*, coalesce(created_at, TIMESTAMP '2024-12-01') AS created_at,
           TIMESTAMP '2024-12-01' AS updated_at
    FROM early s LEFT JOIN prior_dim_passengers d ON d.passenger_id = s.passenger_id
    UNION ALL
    SELECT * FROM prior_dim_passengers ANTI JOIN early USING (passenger_id)
), wide AS (
    SELECT * EXCLUDE (line_id, rescued_data, landed_at),
           (CASE WHEN json_valid(rescued_data) THEN rescued_data END) ->> '$.loyalty_tier'
               AS loyalty_tier,
           landed_at AS ingested_at_silver
    FROM bronze_passengers WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY landed_at DESC, line_id DESC) = 1
), written AS (
    SELECT coalesce(dim_passenger_key,
                    (SELECT greatest(max(dim_passenger_key), 0) FROM first_run)
                    + count(*) FILTER (dim_passenger_key IS NULL) OVER (ORDER BY s.passenger_id)
           ) AS dim_passenger_key,
           s.*, coalesce(created_at, TIMESTAMP '2025-01-01') AS created_at,
           TIMESTAMP '2025-01-01' AS updated_at
    FROM wide s LEFT JOIN first_run d ON d.passenger_id = s.passenger_id
    WHERE s.ingested_at_silver
        > (SELECT coalesce(max(ingested_at_silver), '1900-01-01') FROM first_run)
)
SELECT * FROM written
UNION ALL BY NAME
SELECT d.* REPLACE (if(loyalty_tier IS NULL, updated_at, TIMESTAMP '2025-01-01') AS updated_at),
       loyalty_tier
FROM (SELECT * FROM first_run ANTI JOIN written USING (passenger_id)) d
LEFT JOIN wide USING (passenger_id, ingested_at_silver)
