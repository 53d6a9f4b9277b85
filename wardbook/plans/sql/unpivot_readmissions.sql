SELECT row_no, metric, facility_id, measure_id, file_year, value
FROM @metric_cells WHERE source_table = 'readmissions_2026'
