WITH codes AS (
    SELECT source_table, code_slug, coalesce(@present(measure_name), raw_code) AS label
    FROM @source_rows
    WHERE code_slug IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, code_slug ORDER BY row_no) = 1
)
SELECT upper(topic) || '__' || code_slug || if(metric = 'score', '', '__' || upper(metric)) AS measure_id,
    label || if(metric = 'score', '', ' (' || header || ')') AS measure_name, topic, file_year
FROM codes JOIN @source_metrics USING (source_table)
UNION ALL
SELECT 'LEGACY2011_' || upper(metric), regexp_replace(header, ' ', ' Rate - ') || ' (2011)', topic, file_year
FROM @source_metrics WHERE file_year = 2011
UNION ALL
SELECT upper(topic) || '__' || upper(metric), header, topic, file_year
FROM @source_metrics WHERE file_year = 2026 AND NOT is_long
