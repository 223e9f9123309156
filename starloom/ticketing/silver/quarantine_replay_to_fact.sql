WITH corrected AS (
    SELECT DISTINCT line_id, landed_at, booking_id, passenger_id, raw_amount,
           concat_ws(',', if(booking_id IS NULL, 'rule1', NULL),
                     if(passenger_id IS NULL, 'rule2', NULL),
                     if(amount IS NULL, 'rule3', NULL)) AS failed_rules,
           replace(coalesce(
               raw_amount, (CASE WHEN json_valid(rescued_data) THEN rescued_data END) ->> '$.Amount'
           ), ',', '.') AS text
    FROM typed_bookings
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text AS DOUBLE))
                THEN try_cast(text AS DOUBLE) END AS amount,
           booking_id IS NOT NULL AND passenger_id IS NOT NULL AND amount IS NOT NULL AS passes
    FROM corrected
), facts AS (
    SELECT booking_id, line_id AS fact_line_id, amount AS fact_amount FROM judged WHERE passes
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY landed_at DESC, line_id DESC) = 1
)
SELECT line_id, booking_id, raw_amount, failed_rules, passes AS released, amount,
       fact_line_id, fact_amount
FROM judged LEFT JOIN facts USING (booking_id)
WHERE failed_rules <> ''
