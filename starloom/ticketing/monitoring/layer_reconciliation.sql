WITH layers AS (
    SELECT 'bronze' AS layer, landed_at, amount FROM typed_bookings
    UNION ALL
    SELECT 'silver', landed_at, amount FROM valid_bookings
    UNION ALL
    SELECT 'fact', landed_at, amount FROM current_bookings
), days AS (
    SELECT landed_at::DATE AS landing_day,
           count(*) FILTER (layer = 'bronze') AS bronze_rows,
           count(*) FILTER (layer = 'silver') AS silver_rows,
           count(*) FILTER (layer = 'fact') AS fact_rows,
           sum(amount) FILTER (layer = 'bronze') AS bronze_amount,
           sum(amount) FILTER (layer = 'silver') AS silver_amount,
           sum(amount) FILTER (layer = 'fact') AS fact_amount
    FROM layers GROUP BY ALL
)
SELECT landing_day, bronze_rows, bronze_rows - silver_rows AS dropped_rows, silver_rows,
       silver_rows - fact_rows AS superseded_rows, fact_rows,
       bronze_amount, silver_amount, fact_amount
FROM days
