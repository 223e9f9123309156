WITH sent AS (
    SELECT DISTINCT source_name, file_id, landed_at, unnest(names) AS column_name
    FROM landing_headers
), sources AS (
    SELECT source_name, count(*) AS files, min(landed_at) AS began FROM landing_files GROUP BY ALL
)
SELECT s.source_name, column_name,
       min(landed_at) < '2025-01-08' OR began >= '2025-01-08' AS frozen,
       count(*) AS files_with, files - count(*) AS files_without,
       min(landed_at) AS first_landed_at,
       (SELECT count(field_value) FROM landing_fields f
        WHERE f.source_name = s.source_name AND header_name = column_name) AS filled_values
FROM sent s JOIN sources USING (source_name)
GROUP BY s.source_name, column_name, files, began
