WITH dated AS (
    SELECT *, date_trunc('month', landed_at)::DATE AS update_month
    FROM all_bronze WHERE source_name <> 'bookings'
), updates AS (
    SELECT source_name, update_month, count(*) AS input_rows,
           count(*) - count(natural_id) AS null_key_rows
    FROM dated GROUP BY ALL
), judged AS (
    SELECT *, CASE WHEN sum(null_key_rows) OVER so_far = 0 THEN 'applied'
                   WHEN sum(null_key_rows) OVER so_far = null_key_rows THEN 'failed'
                   ELSE 'blocked' END AS status
    FROM updates WINDOW so_far AS (PARTITION BY source_name ORDER BY update_month)
), applied AS (
    SELECT dated.* FROM dated JOIN judged USING (source_name, update_month) WHERE status = 'applied'
)
SELECT *, (SELECT count(DISTINCT natural_id) FROM applied a
           WHERE a.source_name = j.source_name AND a.update_month <= j.update_month
          ) AS members_after
FROM judged j
