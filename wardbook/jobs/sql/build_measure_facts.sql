SELECT facility_id, measure_id, file_year, value
FROM @metric_cells SEMI JOIN @build_hospital_dimension USING (facility_id)
WHERE measure_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id ORDER BY row_no) = 1
