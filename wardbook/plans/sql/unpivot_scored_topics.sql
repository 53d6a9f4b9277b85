SELECT topic, row_no, metric, facility_id, measure_id, file_year, value
FROM @metric_cells
WHERE source_table IN ('complications_2026', 'infections_2026', 'spending_2026', 'timely_care_2026')
