WITH dated AS (
    SELECT passenger_id, booking_date,
           date_trunc('month', min(booking_date) OVER (PARTITION BY passenger_id))::DATE
               AS cohort_month
    FROM current_bookings WHERE booking_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT passenger_id) AS cohort_size FROM dated GROUP BY ALL
)
SELECT cohort_month, datediff('month', cohort_month, booking_date)::INT AS month_offset,
       count(DISTINCT passenger_id) AS active_passengers, cohort_size,
       count(DISTINCT passenger_id) / cohort_size AS retention
FROM dated JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size
