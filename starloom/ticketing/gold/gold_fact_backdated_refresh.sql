WITH source AS (SELECT * FROM keyed_bookings WHERE ingested_at_silver > '2024-01-15')
SELECT s.* FROM source s LEFT JOIN prior_fact_bookings f ON f.booking_id = s.booking_id
WHERE f.booking_id IS NULL OR f.ingested_at_silver < s.ingested_at_silver
UNION ALL
SELECT * FROM prior_fact_bookings f
ANTI JOIN source s ON f.booking_id = s.booking_id AND f.ingested_at_silver < s.ingested_at_silver
