WITH lines AS (
    SELECT DISTINCT *, CASE WHEN json_valid(rescued_data) THEN rescued_data END AS members
    FROM valid_bookings
), filled AS (
    SELECT *, coalesce(raw_amount, members ->> '$.Amount') AS text FROM lines
), recovered AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS number
    FROM filled
)
SELECT line_id, booking_id, number AS amount,
       raw_amount IS NULL AND number IS NOT NULL AS amount_recovered,
       members ->> '$.channel' AS channel, booking_date, ingested_at_silver
FROM recovered
