WITH checks AS (
    SELECT landed_at, 'rule1' AS rule_name, booking_id IS NULL AS fails,
           passenger_id IS NULL AS fails_other
    FROM bronze_bookings
    UNION ALL
    SELECT landed_at, 'rule2', passenger_id IS NULL, booking_id IS NULL FROM bronze_bookings
)
SELECT landed_at, rule_name, count(*) FILTER (NOT fails) AS passed_rows,
       count(*) FILTER (fails) AS failed_rows,
       count(*) FILTER (fails AND NOT fails_other) AS only_failure_rows,
       count(*) FILTER (fails OR fails_other) AS dropped_rows
FROM checks GROUP BY ALL
