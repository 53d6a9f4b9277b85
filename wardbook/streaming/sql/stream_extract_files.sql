SELECT file_id, status, count(measure_id) AS facts, count(measure_id) - count(value) AS null_values,
    count(DISTINCT facility_id) AS facilities
FROM @validate_extract_files LEFT JOIN @ingest_extract_files USING (file_id)
GROUP BY file_id, status
