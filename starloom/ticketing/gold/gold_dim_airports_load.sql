SELECT * FROM next_dim_airports
