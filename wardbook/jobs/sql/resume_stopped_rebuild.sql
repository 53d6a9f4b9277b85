SELECT topic, count(facility_id) AS facts, count(facility_id) - count(value) AS null_values,
    if(source_no < 3, 1, 2) AS completed_in_run
FROM @source_list LEFT JOIN @build_measure_catalog USING (topic) LEFT JOIN @build_measure_facts USING (measure_id)
WHERE topic IS NOT NULL
GROUP BY topic, source_no
