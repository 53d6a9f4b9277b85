WITH keyed AS (
    SELECT source_table, row_no, is_long, code_slug,
        CASE WHEN source_table != 'directory_2011' OR @tidy(raw_id) IS NOT NULL THEN facility_id END AS id
    FROM @source_rows
), judged AS (
    SELECT *, min(row_no) OVER (PARTITION BY source_table, id, code_slug) AS first_row_no,
        CASE
            WHEN id IS NULL THEN 'no_id'
            WHEN is_long AND code_slug IS NULL THEN 'no_code'
            WHEN id NOT IN (SELECT facility_id FROM @build_hospital_dimension) THEN 'unknown_facility'
            WHEN row_no > first_row_no THEN 'repeated_key'
        END AS reason
    FROM keyed
)
SELECT source_table, row_no, id AS facility_id, reason,
    CASE WHEN reason = 'repeated_key' THEN first_row_no END AS kept_row_no
FROM judged WHERE reason IS NOT NULL
