-- Every record of every download, with the header as record 0. A line is a run of text in which
-- line breaks occur only between quotes.
WITH lines AS (
    SELECT file_id, topic, received_at, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT *, regexp_extract_all(
            regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:[^"\n]|"[^"]*(?:"|$))*(?:\n|$)') AS found
        FROM extract_files
    )
), records AS (
    SELECT *, regexp_replace(line, '\r?\n$', '') || ',' AS record FROM lines
)
SELECT file_id, topic, received_at,
    row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS record_no,
    regexp_full_match(record, '(?:(?:"(?:[^"]|"")*"|[^",\r\n]*),)+') AS is_sound,
    [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
FROM records
WHERE record != ','
