WITH cells AS (
    SELECT file_id, record_no, header_name, header_slug, facility_id, record.topic,
        @slug(code) AS code_slug, fields[column_no] AS field
    FROM @read_extract_records record
    JOIN @download_lines USING (file_id, record_no) JOIN @discover_metric_columns USING (file_id)
)
SELECT file_id, record_no, header_name, facility_id,
    upper(topic) || '__' || CASE
        WHEN topic = 'HAC_Reduction_Program' THEN header_slug
        WHEN header_name = 'Score' THEN code_slug
        ELSE code_slug || '__' || header_slug
    END AS measure_id,
    2026 AS file_year, @number(field) AS value
FROM cells
WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
