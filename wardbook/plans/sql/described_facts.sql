-- The star joined up: each fact with its measure and its hospital.
SELECT * FROM @build_measure_facts
JOIN @build_measure_catalog USING (measure_id, file_year) JOIN @build_hospital_dimension USING (facility_id)
