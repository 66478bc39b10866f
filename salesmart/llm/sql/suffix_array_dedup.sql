WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
places AS (
    SELECT doc_id, place, bytes[place:place] AS byte, bytes[place:place + 199] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(bytes))) AS place FROM texts)
),
starts AS (
    SELECT doc_id, place, byte,
           octet_length(string) = 200 AND count(*) OVER (PARTITION BY string) > 1 AS repeats
    FROM places
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone
    FROM starts
),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
