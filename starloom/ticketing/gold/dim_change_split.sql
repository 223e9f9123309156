WITH compared AS (
    SELECT s.passenger_id, dim_passenger_key, created_at, s.ingested_at_silver,
           CASE WHEN dim_passenger_key IS NOT NULL THEN concat_ws(',',
               CASE WHEN s.full_name IS DISTINCT FROM d.full_name THEN 'full_name' END,
               CASE WHEN s.gender IS DISTINCT FROM d.gender THEN 'gender' END,
               CASE WHEN s.nationality IS DISTINCT FROM d.nationality THEN 'nationality' END,
               CASE WHEN s.email IS DISTINCT FROM d.email THEN 'email' END,
               CASE WHEN s.phone IS DISTINCT FROM d.phone THEN 'phone' END
           ) END AS changed_columns
    FROM current_passengers s LEFT JOIN prior_dim_passengers d USING (passenger_id)
    WHERE s.ingested_at_silver > (SELECT passengers FROM watermarks)
)
SELECT passenger_id,
       CASE WHEN changed_columns <> '' THEN 'changed'
            WHEN changed_columns = '' THEN 'unchanged'
            ELSE 'new' END AS change_type,
       changed_columns, dim_passenger_key, created_at, ingested_at_silver
FROM compared
