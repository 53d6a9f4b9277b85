WITH changes AS (
    SELECT facility_id, measure_id, value, 'download' AS origin, file_id AS origin_id, received_at AS changed_at,
        false AS withdrawn
    FROM @refresh_facts_from_files JOIN extract_files ON file_id = source_file_id
    UNION ALL
    SELECT facility_id, measure_id, value, 'revision', revision_id, revised_at, withdrawn
    FROM @stream_clean_revisions SEMI JOIN @refresh_hospitals_from_files USING (facility_id)
)
SELECT facility_id, measure_id, 2026 AS file_year, value, origin, origin_id, changed_at
FROM changes
QUALIFY row_number() OVER (
    PARTITION BY facility_id, measure_id ORDER BY changed_at DESC, origin DESC, origin_id DESC) = 1 AND NOT withdrawn
UNION ALL
SELECT *, 'load', NULL, NULL FROM @build_measure_facts ANTI JOIN changes USING (facility_id, measure_id)
