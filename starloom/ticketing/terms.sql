-- Terms that the jobs' statements share.
WITH RECURSIVE
typed_bookings AS (
    SELECT line_id, booking_id, passenger_id, flight_id, airport_id,
           amount AS raw_amount, booking_date AS raw_date, rescued_data,
           CASE WHEN regexp_full_match(amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(amount AS DOUBLE))
                THEN try_cast(amount AS DOUBLE) END AS amount,
           CASE WHEN NOT regexp_matches(booking_date, '^ *0000') THEN try_cast(
               regexp_extract(booking_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE
           ) END AS booking_date,
           landed_at, landed_at AS ingested_at_silver
    FROM bronze_bookings
),
typed_flights AS (
    SELECT line_id, flight_id, airline, origin, destination, flight_date AS raw_date,
           CASE WHEN NOT regexp_matches(flight_date, '^ *0000') THEN try_cast(
               regexp_extract(flight_date, '^ *(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE
           ) END AS flight_date,
           landed_at
    FROM bronze_flights
),
valid_bookings AS (
    SELECT * FROM typed_bookings WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL
),
current_bookings AS (
    SELECT * FROM valid_bookings
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC, line_id DESC) = 1
),
current_flights AS (
    SELECT flight_id, airline, origin, destination, flight_date, landed_at AS ingested_at_silver
    FROM typed_flights WHERE flight_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY landed_at DESC, line_id DESC) = 1
),
current_passengers AS (
    SELECT passenger_id, full_name, gender, nationality, email, phone,
           landed_at AS ingested_at_silver
    FROM bronze_passengers WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY landed_at DESC, line_id DESC) = 1
),
current_airports AS (
    SELECT airport_id, airport_name, city, country, landed_at AS ingested_at_silver
    FROM bronze_airports WHERE airport_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY airport_id ORDER BY landed_at DESC, line_id DESC) = 1
),
all_bronze AS (
    SELECT 'bookings' AS source_name, booking_id AS natural_id, line_id, landed_at, rescued_data,
           [passenger_id, flight_id, airport_id, amount, booking_date] AS attributes
    FROM bronze_bookings
    UNION ALL
    SELECT 'flights', flight_id, line_id, landed_at, rescued_data,
           [airline, origin, destination, flight_date]
    FROM bronze_flights
    UNION ALL
    SELECT 'passengers', passenger_id, line_id, landed_at, rescued_data,
           [full_name, gender, nationality, email, phone]
    FROM bronze_passengers
    UNION ALL
    SELECT 'airports', airport_id, line_id, landed_at, rescued_data, [airport_name, city, country]
    FROM bronze_airports
),

-- The stored star, and what the next ordinary load makes of it.
watermarks AS (
    SELECT coalesce(COLUMNS(*), TIMESTAMP '1900-01-01') FROM (
        SELECT (SELECT max(ingested_at_silver) FROM prior_fact_bookings),
               (SELECT max(ingested_at_silver) FROM prior_dim_flights),
               (SELECT max(ingested_at_silver) FROM prior_dim_passengers),
               (SELECT max(ingested_at_silver) FROM prior_dim_airports)
    ) AS stamps(bookings, flights, passengers, airports)
),
keyed_bookings AS (
    SELECT booking_id, amount, booking_date, b.ingested_at_silver,
           b.airport_id, b.flight_id, b.passenger_id,
           dim_passenger_key, dim_flight_key, dim_airport_key
    FROM current_bookings b
    LEFT JOIN prior_dim_passengers USING (passenger_id)
    LEFT JOIN prior_dim_flights USING (flight_id)
    LEFT JOIN prior_dim_airports USING (airport_id)
),
fact_increment AS (
    SELECT * FROM keyed_bookings WHERE ingested_at_silver > (SELECT bookings FROM watermarks)
),
next_fact_bookings AS (
    SELECT i.* FROM fact_increment i LEFT JOIN prior_fact_bookings f ON f.booking_id = i.booking_id
    UNION ALL
    SELECT * FROM prior_fact_bookings ANTI JOIN fact_increment USING (booking_id)
),
next_dim_flights AS (
    SELECT coalesce(dim_flight_key,
                    (SELECT greatest(max(dim_flight_key), 0) FROM prior_dim_flights)
                    + count(*) FILTER (dim_flight_key IS NULL) OVER (ORDER BY s.flight_id)
           ) AS dim_flight_key,
           s.*, coalesce(created_at, TIMESTAMP '2025-01-01 06:00:00') AS created_at,
           TIMESTAMP '2025-01-01 06:00:00' AS updated_at
    FROM current_flights s LEFT JOIN prior_dim_flights d ON d.flight_id = s.flight_id
    WHERE s.ingested_at_silver > (SELECT flights FROM watermarks)
    UNION ALL
    SELECT * FROM prior_dim_flights WHERE flight_id NOT IN (
        SELECT flight_id FROM current_flights
        WHERE ingested_at_silver > (SELECT flights FROM watermarks)
    )
),
next_dim_passengers AS (
    SELECT coalesce(dim_passenger_key,
                    (SELECT greatest(max(dim_passenger_key), 0) FROM prior_dim_passengers)
                    + count(*) FILTER (dim_passenger_key IS NULL) OVER (ORDER BY s.passenger_id)
           ) AS dim_passenger_key,
           s.*, coalesce(created_at, TIMESTAMP '2025-01-01 06:00:00') AS created_at,
           TIMESTAMP '2025-01-01 06:00:00' AS updated_at
    FROM current_passengers s LEFT JOIN prior_dim_passengers d ON d.passenger_id = s.passenger_id
    WHERE s.ingested_at_silver > (SELECT passengers FROM watermarks)
    UNION ALL
    SELECT * FROM prior_dim_passengers WHERE passenger_id NOT IN (
        SELECT passenger_id FROM current_passengers
        WHERE ingested_at_silver > (SELECT passengers FROM watermarks)
    )
),
next_dim_airports AS (
    SELECT coalesce(dim_airport_key,
                    (SELECT greatest(max(dim_airport_key), 0) FROM prior_dim_airports)
                    + count(*) FILTER (dim_airport_key IS NULL) OVER (ORDER BY s.airport_id)
           ) AS dim_airport_key,
           s.*, coalesce(created_at, TIMESTAMP '2025-01-01 06:00:00') AS created_at,
           TIMESTAMP '2025-01-01 06:00:00' AS updated_at
    FROM current_airports s LEFT JOIN prior_dim_airports d ON d.airport_id = s.airport_id
    WHERE s.ingested_at_silver > (SELECT airports FROM watermarks)
    UNION ALL
    SELECT * FROM prior_dim_airports WHERE airport_id NOT IN (
        SELECT airport_id FROM current_airports
        WHERE ingested_at_silver > (SELECT airports FROM watermarks)
    )
),

-- The files that wait in the landing folders.
usual_columns(source_name, usual) AS (
    VALUES ('bookings',
            ['booking_id', 'passenger_id', 'flight_id', 'airport_id', 'amount', 'booking_date']),
           ('flights', ['flight_id', 'airline', 'origin', 'destination', 'flight_date']),
           ('passengers', ['passenger_id', 'full_name', 'gender', 'nationality', 'email', 'phone']),
           ('airports', ['airport_id', 'airport_name', 'city', 'country'])
),
split_lines AS (
    SELECT file_id, line_id,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT file_id, line_id, line_text AS text FROM landing_lines
        WHERE trim(line_text, ' ') <> ''
        UNION ALL
        SELECT file_id, NULL, regexp_replace(header_text, '^\x{FEFF}', '') FROM landing_files
    )
),
landing_headers AS (
    SELECT file_id, source_name, landed_at, fields AS names
    FROM landing_files JOIN split_lines USING (file_id) WHERE line_id IS NULL
),
landing_records AS (
    SELECT * FROM landing_headers JOIN split_lines USING (file_id) WHERE line_id IS NOT NULL
),
landing_fields AS (
    SELECT file_id, source_name, landed_at, line_id, place,
           nullif(fields[place], '') AS field_value,
           names[place] AS header_name, coalesce(names[place], '_c' || (place - 1)) AS field_name
    FROM (SELECT *, generate_subscripts(fields, 1) AS place FROM landing_records)
),
rescued_fields AS (
    SELECT * FROM landing_fields JOIN usual_columns USING (source_name)
    WHERE field_value IS NOT NULL AND NOT list_contains(usual, field_name)
)
