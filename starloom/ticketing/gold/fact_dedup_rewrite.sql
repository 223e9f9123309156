SELECT *, count(*) OVER (PARTITION BY booking_id) - 1 AS removed_rows
FROM prior_fact_bookings
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY ingested_at_silver DESC, amount DESC NULLS LAST, booking_date DESC NULLS LAST,
             airport_id DESC NULLS LAST, flight_id DESC NULLS LAST, passenger_id DESC,
             dim_passenger_key DESC NULLS LAST, dim_flight_key DESC NULLS LAST,
             dim_airport_key DESC NULLS LAST
) = 1
