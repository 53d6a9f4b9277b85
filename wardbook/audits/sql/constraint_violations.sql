-- Hospitals and measures are derived with one complete row per key, so only the other tables can offend.
WITH delivered AS (
    SELECT 'hospital_measures' AS table_name, facility_id, measure_id,
        facility_id IS NOT NULL AND measure_id IS NOT NULL AS has_key
    FROM @metric_cells
    UNION ALL
    SELECT 'hac_payment_reduction', facility_id, NULL, facility_id IS NOT NULL
    FROM @source_rows WHERE source_table = 'hac_program_2026'
)
SELECT table_name, if(has_key, 'primary_key', 'not_null') AS check_name, facility_id, measure_id,
    count(*) AS row_count
FROM delivered
GROUP BY table_name, has_key, facility_id, measure_id HAVING row_count > 1 OR NOT has_key
UNION ALL
SELECT table_name, 'foreign_key', facility_id, NULL, count(*)
FROM delivered ANTI JOIN @build_hospital_dimension USING (facility_id)
WHERE facility_id IS NOT NULL
GROUP BY table_name, facility_id
