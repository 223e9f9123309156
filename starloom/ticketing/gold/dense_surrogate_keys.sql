SELECT passenger_id, dim_passenger_key, false AS is_new FROM prior_dim_passengers
UNION ALL
SELECT passenger_id,
       (SELECT coalesce(max(dim_passenger_key), 0) FROM prior_dim_passengers)
       + row_number() OVER (ORDER BY passenger_id),
       true
FROM current_passengers ANTI JOIN prior_dim_passengers USING (passenger_id)
