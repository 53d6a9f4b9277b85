WITH offers AS (
    SELECT facility_id, hospital_name, address, city, state, zip_code, county, phone_number,
        row_number() OVER (ORDER BY received_at, file_id, record_no DESC) AS strength
    FROM @read_extract_records JOIN extract_files USING (file_id)
    WHERE facility_id IS NOT NULL
    UNION ALL
    SELECT facility_id, hospital_name, address, city, state, zip_code, county, phone_number, 0
    FROM @build_hospital_dimension
), merged AS (
    -- arg_max passes over null values.
    SELECT facility_id, arg_max(COLUMNS(* EXCLUDE (facility_id, strength)), strength)
    FROM offers GROUP BY facility_id
)
SELECT m.*,
    CASE
        WHEN h.facility_id IS NULL THEN 'inserted'
        WHEN [m.hospital_name, m.address, m.city, m.state, m.zip_code, m.county, m.phone_number] IS DISTINCT FROM
            [h.hospital_name, h.address, h.city, h.state, h.zip_code, h.county, h.phone_number] THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM merged m LEFT JOIN @build_hospital_dimension h ON m.facility_id = h.facility_id
