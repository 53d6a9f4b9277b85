-- Every metric cell of the seven measure extracts, as written and as a fact.
WITH cells AS (
    SELECT source_table, row_no, facility_id, code_slug, metric, cell
    FROM @source_rows UNPIVOT INCLUDE NULLS (cell FOR metric IN (COLUMNS(
        '^(mortality_|readmission_|number_of_|denominator|sample)|(score|_estimate|_ratio|_rate|_sir|_value)$')))
    SEMI JOIN @source_metrics USING (source_table, metric)
)
SELECT source_table, topic, row_no, metric, cell, facility_id,
    CASE
        WHEN file_year = 2011 THEN 'LEGACY2011_' || upper(metric)
        WHEN NOT is_long THEN upper(topic) || '__' || upper(metric)
        WHEN metric = 'score' THEN upper(topic) || '__' || code_slug
        ELSE upper(topic) || '__' || code_slug || '__' || upper(metric)
    END AS measure_id,
    file_year, @number(cell) AS value
FROM cells JOIN @source_metrics USING (source_table, metric)
