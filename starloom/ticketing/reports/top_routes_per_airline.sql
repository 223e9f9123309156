WITH routes AS (
    SELECT airline, origin, destination, count(DISTINCT booking_id) AS bookings,
           count(DISTINCT dim_flight_key) AS flights, sum(amount) AS revenue
    FROM prior_fact_bookings JOIN prior_dim_flights USING (dim_flight_key)
    WHERE airline IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY ALL
)
SELECT airline, (row_number() OVER ranking)::INT AS route_rank, * EXCLUDE (airline)
FROM routes WINDOW ranking AS (PARTITION BY airline ORDER BY bookings DESC, origin, destination)
QUALIFY route_rank <= 5
