WITH eligible AS (
    SELECT facility_id, 2011 AS file_year FROM @build_hospital_dimension WHERE in_2011_data = 1
    UNION ALL SELECT facility_id, 2026 FROM @build_hospital_dimension WHERE in_2026_data = 1
)
SELECT m.measure_id, topic, count(e.facility_id) AS eligible, count(value) AS reported,
    count(f.facility_id) - count(value) AS listed_unreported,
    count(e.facility_id) - count(f.facility_id) AS not_listed
FROM @build_measure_catalog m
LEFT JOIN eligible e USING (file_year)
LEFT JOIN @build_measure_facts f ON f.facility_id = e.facility_id AND f.measure_id = m.measure_id
GROUP BY m.measure_id, topic
