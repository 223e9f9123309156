WITH RECURSIVE direct AS (
    SELECT DISTINCT origin, destination FROM current_flights WHERE origin <> destination
), trips(origin, destination, legs, first_stop) USING KEY (origin, destination) AS (
    SELECT origin, destination, 1, destination FROM direct
    UNION ALL
    SELECT t.origin, d.destination, min(t.legs) + 1, min(t.first_stop)
    FROM trips t
    JOIN direct d ON d.origin = t.destination AND d.destination <> t.origin
    ANTI JOIN recurring.trips known ON known.origin = t.origin AND known.destination = d.destination
    GROUP BY t.origin, d.destination
)
SELECT * FROM trips
