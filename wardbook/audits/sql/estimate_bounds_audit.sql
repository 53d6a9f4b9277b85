SELECT s.facility_id, s.measure_id, s.value AS score, l.value AS lower_estimate, h.value AS higher_estimate,
    [moved FOR moved IN [round(s.value * factor, 9) FOR factor IN [1e-1, 1e1, 1e-2, 1e2, 1e-3, 1e3]]
        IF moved BETWEEN l.value AND h.value][1] AS likely_score
FROM @build_measure_facts s
LEFT JOIN @build_measure_facts l ON l.facility_id = s.facility_id AND l.measure_id = s.measure_id || '__LOWER_ESTIMATE'
LEFT JOIN @build_measure_facts h ON h.facility_id = s.facility_id AND h.measure_id = s.measure_id || '__HIGHER_ESTIMATE'
WHERE s.value < l.value OR s.value > h.value
