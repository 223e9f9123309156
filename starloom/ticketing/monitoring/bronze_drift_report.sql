WITH members AS (
    SELECT source_name, landed_at, unnest(list_distinct(json_keys(
               CASE WHEN json_valid(rescued_data) THEN rescued_data END
           ))) AS field_name
    FROM all_bronze
)
SELECT source_name, field_name, count(*) AS rescued_rows, count(DISTINCT landed_at) AS deliveries,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM members GROUP BY ALL
