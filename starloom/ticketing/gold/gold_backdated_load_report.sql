WITH offered(table_name, id, stamp) AS (
    SELECT 'fact_bookings', booking_id, ingested_at_silver FROM current_bookings
    UNION ALL SELECT 'dim_flights', flight_id, ingested_at_silver FROM current_flights
    UNION ALL SELECT 'dim_passengers', passenger_id, ingested_at_silver FROM current_passengers
    UNION ALL SELECT 'dim_airports', airport_id, ingested_at_silver FROM current_airports
), held(table_name, id, stamp) AS (
    SELECT 'fact_bookings', booking_id, ingested_at_silver FROM prior_fact_bookings
    UNION ALL SELECT 'dim_flights', flight_id, ingested_at_silver FROM prior_dim_flights
    UNION ALL SELECT 'dim_passengers', passenger_id, ingested_at_silver FROM prior_dim_passengers
    UNION ALL SELECT 'dim_airports', airport_id, ingested_at_silver FROM prior_dim_airports
), ids AS (
    SELECT * FROM (SELECT * FROM offered WHERE stamp > '2024-01-15')
    FULL JOIN (
        SELECT table_name, id, count(*) AS copies, min(stamp) AS oldest, max(stamp) AS newest
        FROM held GROUP BY ALL
    ) USING (table_name, id)
)
SELECT table_name,
       count(stamp) FILTER (copies IS NULL) AS inserted,
       count(*) FILTER (stamp > oldest) AS updated,
       count(*) FILTER (stamp <= oldest) AS ignored,
       coalesce(sum(copies), 0)::BIGINT + inserted AS stored_rows,
       max(greatest(stamp, newest)) AS watermark
FROM unnest(['fact_bookings', 'dim_flights', 'dim_passengers', 'dim_airports']) AS gold(table_name)
LEFT JOIN ids USING (table_name) GROUP BY table_name
