WITH delivered AS (
    SELECT *, [full_name, gender, nationality, email, phone] AS attributes
    FROM bronze_passengers WHERE passenger_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY passenger_id, landed_at ORDER BY line_id DESC) = 1
), changes AS (
    SELECT * FROM delivered
    QUALIFY attributes IS DISTINCT FROM
            lag(attributes) OVER (PARTITION BY passenger_id ORDER BY landed_at)
)
SELECT passenger_id, (row_number() OVER in_time)::INT AS version_no,
       full_name, gender, nationality, email, phone,
       landed_at AS valid_from, lead(landed_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY passenger_id ORDER BY landed_at)
