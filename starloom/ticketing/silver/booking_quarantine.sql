SELECT *, CASE WHEN passenger_id IS NOT NULL THEN 'rule1'
               WHEN booking_id IS NOT NULL THEN 'rule2'
               ELSE 'rule1,rule2' END AS failed_rules
FROM bronze_bookings WHERE booking_id IS NULL OR passenger_id IS NULL
