WITH columns AS (
    SELECT 'hospitals' AS table_name, * FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM @build_hospital_dimension) ON COLUMNS(*))
    UNION ALL SELECT 'measures', * FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM @build_measure_catalog) ON COLUMNS(*))
    UNION ALL SELECT 'hospital_measures', * FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM @build_measure_facts) ON COLUMNS(*))
    UNION ALL SELECT 'hac_payment_reduction', * FROM (
        UNPIVOT (SELECT coalesce(list(COLUMNS(*)::VARCHAR), []) FROM @build_payment_reduction) ON COLUMNS(*))
), typed AS (
    SELECT table_name, name, value AS cells,
        regexp_full_match(name, 'emergency_services|beds|lat|lon|in_.*|has_.*|file_year|value') AS is_numeric
    FROM columns
)
SELECT table_name, name AS column_name, len(cells) AS row_count, list_count(cells) AS non_null,
    CASE WHEN NOT is_numeric THEN coalesce(list_sum([length(c) FOR c IN cells]), 0)::BIGINT END AS total_chars,
    CASE WHEN is_numeric THEN list_sum([TRY_CAST(c AS DOUBLE) FOR c IN cells]) END AS total
FROM typed
