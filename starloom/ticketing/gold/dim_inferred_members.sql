SELECT passenger_id,
       (SELECT greatest(max(dim_passenger_key), 0) FROM prior_dim_passengers)
       + row_number() OVER (ORDER BY passenger_id) AS dim_passenger_key,
       TIMESTAMP '1900-01-01' AS ingested_at_silver,
       TIMESTAMP '2025-01-01 06:00:00' AS created_at, TIMESTAMP '2025-01-01 06:00:00' AS updated_at,
       count(DISTINCT booking_id) AS waiting_bookings, min(landed_at) AS first_seen_at
FROM valid_bookings
ANTI JOIN prior_dim_passengers USING (passenger_id)
ANTI JOIN bronze_passengers USING (passenger_id)
GROUP BY passenger_id
