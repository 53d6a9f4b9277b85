SELECT facility_id, hospital_name, state, rate_2011 AS mortality_rate_2011, rate_2026 AS mortality_rate_2026,
    round((rate_2026 - rate_2011)::DECIMAL(38, 9), 2)::DOUBLE AS change_in_rate
FROM @era_pairs JOIN @build_hospital_dimension USING (facility_id)
WHERE condition_name = 'heart_attack'
ORDER BY change_in_rate DESC, facility_id LIMIT 20
