SELECT * FROM current_airports
