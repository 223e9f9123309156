SELECT file_id, source_name, field_name, field_value, count(*) AS occurrences
FROM rescued_fields GROUP BY ALL
