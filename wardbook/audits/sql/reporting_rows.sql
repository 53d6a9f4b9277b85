-- The topic rows whose hospitals approx_reporting_hospitals counts: those with an id and any number.
SELECT @present(state) AS state, topic, facility_id
FROM @source_rows SEMI JOIN (SELECT * FROM @metric_cells WHERE value IS NOT NULL) USING (source_table, row_no)
WHERE file_year = 2026 AND facility_id IS NOT NULL
