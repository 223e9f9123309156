WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes
    FROM documents
), places AS (
    SELECT doc_id, place, substring(digits, 2 * place + 1, 200) AS ahead
    FROM (SELECT doc_id, digits, unnest(range(n_bytes)) AS place FROM texts)
), windows AS (
    SELECT doc_id, place, left(ahead, 2) AS byte,
        length(ahead) = 200
            AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_repeat
    FROM places
), covered AS (
    SELECT doc_id, place, byte,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS is_cut
    FROM windows
), runs AS (
    SELECT *, is_cut > lag(is_cut, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS starts_run
    FROM covered
)
SELECT doc_id, n_bytes, count(*) FILTER (is_cut) AS n_removed, count(*) FILTER (starts_run) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_cut), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id, n_bytes
