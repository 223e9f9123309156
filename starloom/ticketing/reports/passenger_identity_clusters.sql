WITH RECURSIVE contacts AS (
    SELECT passenger_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS contact
    FROM bronze_passengers
    UNION
    SELECT passenger_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM bronze_passengers
), personal AS (
    SELECT * FROM contacts WHERE passenger_id IS NOT NULL AND contact <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, contact) <= 20
), links AS (
    SELECT a.passenger_id AS one, b.passenger_id AS other
    FROM personal a JOIN personal b USING (kind, contact)
), reach(passenger_id, reached) AS (
    SELECT passenger_id, passenger_id FROM current_passengers
    UNION
    SELECT passenger_id, other FROM reach JOIN links ON one = reached
)
SELECT passenger_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
