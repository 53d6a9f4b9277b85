WITH headers AS (
    SELECT file_id, count(*)::INT AS width, list(header_name) AS names,
        count(nullif(header_name, '')) > count(DISTINCT nullif(header_name, '')) AS repeats_a_name
    FROM @download_headers GROUP BY file_id
), records AS (
    SELECT file_id, max(record_no) AS records, bool_and(is_sound) AS is_sound, max(len(fields)) AS widest
    FROM @download_lines GROUP BY file_id
)
SELECT file_id,
    CASE
        WHEN source_no IS NULL OR source_no < 1 THEN 'unknown_topic'
        WHEN width IS NULL THEN 'empty'
        WHEN NOT is_sound OR widest > width OR repeats_a_name THEN 'malformed'
        WHEN NOT list_contains(names, 'Facility ID') THEN 'missing_column'
        WHEN is_long AND NOT list_contains(names, if(source_no = 3, 'Measure Name', 'Measure ID'))
            THEN 'missing_column'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN width END AS column_count,
    CASE WHEN status = 'ok' THEN records END AS record_count
FROM extract_files
LEFT JOIN @source_list USING (topic) LEFT JOIN headers USING (file_id) LEFT JOIN records USING (file_id)
