WITH candidates AS (
    SELECT 'hospitals' AS table_name, facility_id AS key_1, '' AS key_2,
        in_2011_data + in_2026_data + has_name_conflict_2026 IS NULL AS lacks_value, false AS is_orphan
    FROM @build_hospital_dimension
    UNION ALL
    SELECT 'measures', measure_id, '', measure_name IS NULL OR topic IS NULL OR file_year IS NULL, false
    FROM @build_measure_catalog
    UNION ALL
    SELECT 'hospital_measures', c.facility_id, c.measure_id, false,
        c.facility_id IS DISTINCT FROM h.facility_id OR c.measure_id IS DISTINCT FROM m.measure_id
    FROM @metric_cells c
    LEFT JOIN @build_hospital_dimension h ON c.facility_id = h.facility_id
    LEFT JOIN @build_measure_catalog m ON c.measure_id = m.measure_id
    UNION ALL
    SELECT 'hac_payment_reduction', r.facility_id, '2026', false, r.facility_id IS DISTINCT FROM h.facility_id
    FROM @source_rows r LEFT JOIN @build_hospital_dimension h ON r.facility_id = h.facility_id
    WHERE source_table = 'hac_program_2026'
), counts AS (
    SELECT table_name,
        count(*) FILTER (lacks_value IS NOT NULL AND (lacks_value OR key_1 || key_2 IS NULL)) AS not_null,
        count(key_1 || key_2) - count(DISTINCT key_1 || ' ' || key_2) AS primary_key,
        count(*) FILTER (is_orphan) AS foreign_key
    FROM (SELECT unnest(['hospitals', 'measures', 'hospital_measures', 'hac_payment_reduction']) AS table_name)
    LEFT JOIN candidates USING (table_name)
    GROUP BY table_name
)
SELECT table_name, check_name, violations, sum(violations) OVER () = 0 AS published
FROM counts UNPIVOT (violations FOR check_name IN (not_null, primary_key, foreign_key))
