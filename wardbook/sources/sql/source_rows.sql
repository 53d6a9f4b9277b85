-- The rows of all eight extracts, with their keys.
WITH stacked AS (
    SELECT 'directory_2011' AS source_table, * FROM directory_2011
    UNION ALL BY NAME SELECT 'outcomes_2011' AS source_table, * FROM outcomes_2011
    UNION ALL BY NAME SELECT 'complications_2026' AS source_table, measure_id AS code, * FROM complications_2026
    UNION ALL BY NAME SELECT 'infections_2026' AS source_table, measure_id AS code, * FROM infections_2026
    UNION ALL BY NAME SELECT 'readmissions_2026' AS source_table, measure_name AS code, * FROM readmissions_2026
    UNION ALL BY NAME SELECT 'spending_2026' AS source_table, measure_id AS code, * FROM spending_2026
    UNION ALL BY NAME SELECT 'timely_care_2026' AS source_table, measure_id AS code, * FROM timely_care_2026
    UNION ALL BY NAME SELECT 'hac_program_2026' AS source_table, * FROM hac_program_2026
), written AS (
    SELECT * EXCLUDE (facility_id, measure_id),
        coalesce(@present(provider_number), @present(facility_id)) AS raw_id, @present(code) AS raw_code
    FROM stacked JOIN @source_list USING (source_table)
)
SELECT * EXCLUDE (metric_headers), @padded_id(raw_id) AS facility_id, @slug(raw_code) AS code_slug
FROM written
