WITH updates(update_no, began, ended) AS (
    VALUES (1, TIMESTAMP '-infinity', TIMESTAMP '2024-07-01'),
           (2, TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-01'),
           (3, TIMESTAMP '2024-12-01', TIMESTAMP 'infinity')
), members AS (
    SELECT update_no, source_name, natural_id, max(landed_at) >= began AS stamped
    FROM updates JOIN all_bronze ON landed_at < ended
    WHERE source_name <> 'bookings' AND natural_id IS NOT NULL
    GROUP BY update_no, began, source_name, natural_id
), bookings AS (
    SELECT *, landed_at >= began AS stamped FROM updates JOIN valid_bookings ON landed_at < ended
), stored AS (
    SELECT update_no, source_name AS table_name, stamped FROM members
    UNION ALL
    SELECT update_no, 'bookings', stamped FROM bookings
    UNION ALL
    SELECT b.update_no, 'business', b.stamped OR f.stamped OR p.stamped OR a.stamped
    FROM bookings b
    JOIN members f ON f.update_no = b.update_no AND f.natural_id = flight_id
    JOIN members p ON p.update_no = b.update_no AND p.natural_id = passenger_id
    JOIN members a ON a.update_no = b.update_no AND a.natural_id = airport_id
    WHERE f.source_name = 'flights' AND p.source_name = 'passengers' AND a.source_name = 'airports'
), reported AS (
    SELECT update_no,
           unnest(['bookings', 'flights', 'passengers', 'airports', 'business']) AS table_name
    FROM updates
)
SELECT update_no, table_name, count(stamped) AS total_rows,
       count(*) FILTER (stamped) AS stamped_rows
FROM reported LEFT JOIN stored USING (update_no, table_name) GROUP BY ALL
