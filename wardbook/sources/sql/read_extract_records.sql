WITH cells AS (
    SELECT file_id, record_no, line.topic, header_name, fields[column_no] AS field
    FROM @download_lines line JOIN @download_headers USING (file_id) JOIN @validate_extract_files USING (file_id)
    WHERE status = 'ok' AND record_no > 0
), named AS (
    SELECT *, @present(field) AS cell FROM cells
)
SELECT file_id, record_no, topic,
    max(@padded_id(cell)) FILTER (header_name = 'Facility ID') AS facility_id,
    max(cell) FILTER (header_name = 'Facility Name') AS hospital_name,
    max(cell) FILTER (header_name = 'Address') AS address,
    max(cell) FILTER (header_name = 'City/Town') AS city,
    max(cell) FILTER (header_name = 'State') AS state,
    max(cell) FILTER (header_name = 'ZIP Code') AS zip_code,
    max(cell) FILTER (header_name = 'County/Parish') AS county,
    max(cell) FILTER (header_name = 'Telephone Number') AS phone_number,
    max(cell) FILTER (is_long AND header_name = if(source_no = 3, 'Measure Name', 'Measure ID')) AS code
FROM named JOIN @source_list USING (topic)
GROUP BY file_id, record_no, topic
