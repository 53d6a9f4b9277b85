WITH files AS (
    SELECT file_id, topic, received_at
    FROM extract_files JOIN @validate_extract_files USING (file_id) WHERE status = 'ok'
), seen AS (
    SELECT topic, header_name, bool_or(header_slug IS NOT NULL) AS is_metric, count(*) AS files_with,
        min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM @download_headers SEMI JOIN files USING (file_id)
    LEFT JOIN @discover_metric_columns USING (file_id, header_name)
    WHERE header_name != ''
    GROUP BY topic, header_name
)
SELECT topic, header_name, is_metric, files_with, count(*) - files_with AS files_without, first_seen, last_seen,
    count(*) FILTER (received_at < first_seen) AS files_before,
    count(*) FILTER (received_at > last_seen) AS files_since
FROM seen JOIN files USING (topic)
GROUP BY topic, header_name, is_metric, files_with, first_seen, last_seen
