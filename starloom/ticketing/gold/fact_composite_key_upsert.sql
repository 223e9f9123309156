WITH stored AS (
    SELECT * EXCLUDE (dim_passenger_key, dim_flight_key, dim_airport_key) FROM prior_fact_bookings
), source AS (
    SELECT booking_id, amount, booking_date, ingested_at_silver, airport_id, flight_id, passenger_id
    FROM valid_bookings WHERE landed_at > (SELECT bookings FROM watermarks)
    QUALIFY row_number() OVER (PARTITION BY booking_id, passenger_id, airport_id, flight_id
                               ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT source.* FROM source LEFT JOIN stored USING (booking_id, passenger_id, airport_id, flight_id)
UNION ALL
SELECT * FROM stored ANTI JOIN source USING (booking_id, passenger_id, airport_id, flight_id)
