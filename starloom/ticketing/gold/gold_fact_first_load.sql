SELECT * FROM keyed_bookings WHERE ingested_at_silver > '1900-01-01'
