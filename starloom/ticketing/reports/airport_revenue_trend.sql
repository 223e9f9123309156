WITH daily AS (
    SELECT airport_id, booking_date, count(*) AS bookings, sum(coalesce(amount, 0)) AS revenue
    FROM current_bookings WHERE airport_id IS NOT NULL AND booking_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER by_day AS running_revenue
FROM daily WINDOW by_day AS (PARTITION BY airport_id ORDER BY booking_date)
