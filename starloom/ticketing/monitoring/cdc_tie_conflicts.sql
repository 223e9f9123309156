SELECT source_name, natural_id, landed_at, count(DISTINCT attributes) AS versions,
       count(*) AS tied_rows, max(line_id) AS winning_line_id,
       landed_at = max(landed_at) OVER (PARTITION BY source_name, natural_id) AS is_current
FROM all_bronze WHERE natural_id IS NOT NULL
GROUP BY source_name, natural_id, landed_at
QUALIFY versions > 1
