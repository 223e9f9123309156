SELECT * FROM next_dim_flights
