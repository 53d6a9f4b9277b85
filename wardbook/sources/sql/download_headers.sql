SELECT file_id, topic, received_at, column_no, @strip(padded) AS header_name
FROM (
    SELECT *, ' ' || unnest(fields) AS padded, generate_subscripts(fields, 1)::INT AS column_no
    FROM @download_lines WHERE record_no = 0
)
