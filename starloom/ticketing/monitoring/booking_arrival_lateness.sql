WITH firsts AS (
    SELECT (landed_at::DATE - booking_date)::INT AS days_late FROM valid_bookings
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at, line_id) = 1
)
SELECT days_late, count(*) AS bookings,
       CASE WHEN days_late IS NOT NULL
            THEN sum(count(days_late)) OVER (ORDER BY days_late) / sum(count(days_late)) OVER ()
       END AS cumulative_share
FROM firsts GROUP BY days_late
