SELECT row_no, facility_id, measure_id, file_year, value FROM @metric_cells WHERE source_table = 'outcomes_2011'
