WITH dated AS (
    SELECT *, min(landed_at) OVER (PARTITION BY source_name, natural_id) AS first_seen
    FROM all_bronze
)
SELECT source_name, landed_at, count(*) AS delivered_rows,
       count(*) - count(DISTINCT line_id) AS reloaded_rows,
       count(DISTINCT natural_id) FILTER (landed_at = first_seen) AS new_ids,
       count(DISTINCT natural_id) FILTER (landed_at > first_seen) AS known_ids,
       (epoch_us(landed_at) - lag(epoch_us(landed_at)) OVER in_time) / 3.6e9 AS gap_hours
FROM dated GROUP BY source_name, landed_at
WINDOW in_time AS (PARTITION BY source_name ORDER BY landed_at)
