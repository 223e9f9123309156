WITH source AS (
    SELECT booking_id, max(landed_at) AS source_stamp FROM valid_bookings GROUP BY ALL
), stored AS (
    SELECT booking_id, min(ingested_at_silver) AS stored_stamp, count(*) AS copies
    FROM prior_fact_bookings GROUP BY ALL
), actions AS (
    SELECT booking_id,
           CASE WHEN stored_stamp IS NULL THEN 'insert'
                WHEN source_stamp IS NULL THEN 'keep'
                WHEN source_stamp > stored_stamp THEN 'update'
                ELSE 'skip' END AS merge_action,
           source_stamp, stored_stamp, coalesce(copies, 0) AS stored_rows
    FROM source FULL JOIN stored USING (booking_id)
)
SELECT *, merge_action IN ('insert', 'update') AND coalesce(
              source_stamp <= (SELECT max(ingested_at_silver) FROM prior_fact_bookings), false
          ) AS behind_watermark
FROM actions
