WITH leads AS (
    SELECT airline, amount, flight_date - booking_date AS days
    FROM prior_fact_bookings JOIN prior_dim_flights USING (dim_flight_key)
)
SELECT airline,
       CASE WHEN days < 0 THEN 'after' WHEN days <= 6 THEN '0-6' WHEN days <= 13 THEN '7-13'
            WHEN days <= 29 THEN '14-29' WHEN days <= 59 THEN '30-59' WHEN days >= 60 THEN '60+'
            ELSE 'unknown' END AS lead_band,
       count(*) AS fact_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share_of_airline,
       avg(amount) AS average_amount
FROM leads GROUP BY 1, 2
