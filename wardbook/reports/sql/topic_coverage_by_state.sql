SELECT state,
    round((count(DISTINCT (facility_id, topic)) / count(DISTINCT facility_id))::DECIMAL(38, 9), 2)::DOUBLE
        AS avg_topics_reported,
    count(DISTINCT facility_id) AS num_hospitals
FROM @reported_facts WHERE file_year = 2026
GROUP BY state HAVING num_hospitals >= 10
ORDER BY avg_topics_reported DESC, state NULLS LAST LIMIT 15
