WITH checked(dimension, id, key, amount, owner, is_member) AS (
    SELECT 'flights', f.flight_id, f.dim_flight_key, amount, d.flight_id,
           f.flight_id IN (SELECT flight_id FROM prior_dim_flights)
    FROM prior_fact_bookings f LEFT JOIN prior_dim_flights d USING (dim_flight_key)
    UNION ALL
    SELECT 'passengers', f.passenger_id, f.dim_passenger_key, amount, d.passenger_id,
           f.passenger_id IN (SELECT passenger_id FROM prior_dim_passengers)
    FROM prior_fact_bookings f LEFT JOIN prior_dim_passengers d USING (dim_passenger_key)
    UNION ALL
    SELECT 'airports', f.airport_id, f.dim_airport_key, amount, d.airport_id,
           f.airport_id IN (SELECT airport_id FROM prior_dim_airports)
    FROM prior_fact_bookings f LEFT JOIN prior_dim_airports d USING (dim_airport_key)
)
SELECT dimension,
       CASE WHEN key IS NULL AND id IS NULL THEN 'no_id'
            WHEN key IS NULL AND is_member THEN 'repairable'
            WHEN key IS NULL THEN 'unknown_id'
            WHEN owner IS NULL THEN 'dangling'
            WHEN owner = id THEN 'ok'
            ELSE 'wrong_member' END AS verdict,
       count(*) AS fact_rows, count(DISTINCT id) AS distinct_ids, sum(amount) AS total_amount
FROM checked GROUP BY ALL
