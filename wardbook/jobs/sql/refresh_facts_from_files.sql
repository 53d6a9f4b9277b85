WITH winners AS (
    SELECT facility_id, measure_id, file_year, value, file_id AS source_file_id
    FROM @ingest_extract_files JOIN extract_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY facility_id, measure_id ORDER BY received_at DESC, file_id DESC, record_no, header_name) = 1
)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM @build_measure_facts ANTI JOIN winners USING (facility_id, measure_id)
