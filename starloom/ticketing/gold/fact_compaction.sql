SELECT * FROM prior_fact_bookings
