SELECT * FROM current_passengers
