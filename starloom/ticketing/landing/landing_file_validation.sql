WITH records AS (
    SELECT file_id, len(fields) - len(names) AS surplus,
           row_number() OVER (
               PARTITION BY source_name, line_text ORDER BY landed_at, file_id, line_id
           ) AS sighting
    FROM landing_records JOIN landing_lines USING (file_id, line_id)
)
SELECT h.file_id, source_name, len(names)::INT AS header_fields, count(surplus) AS records,
       (SELECT count(*) FROM landing_lines l
        WHERE l.file_id = h.file_id AND trim(line_text, ' ') = '') AS blank_lines,
       count(*) FILTER (surplus < 0) AS short_records,
       count(*) FILTER (surplus > 0) AS long_records,
       count(*) FILTER (sighting > 1) AS repeated_records
FROM landing_headers h LEFT JOIN records USING (file_id)
GROUP BY h.file_id, source_name, names
