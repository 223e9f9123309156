SELECT * FROM next_fact_bookings
