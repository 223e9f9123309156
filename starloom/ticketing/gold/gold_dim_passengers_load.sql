SELECT * FROM next_dim_passengers
