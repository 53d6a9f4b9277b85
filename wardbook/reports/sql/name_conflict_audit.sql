SELECT facility_id, hospital_name, state, has_name_conflict_2026
FROM @build_hospital_dimension WHERE has_name_conflict_2026 = 1
