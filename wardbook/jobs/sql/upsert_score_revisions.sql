SELECT facility_id, measure_id, 2026 AS file_year, value, revision_id
FROM @stream_latest_scores SEMI JOIN @build_hospital_dimension USING (facility_id)
UNION ALL
SELECT *, NULL FROM @build_measure_facts ANTI JOIN @stream_clean_revisions USING (facility_id, measure_id)
