SELECT a.measure_id AS measure_a, b.measure_id AS measure_b, count(*) AS hospitals,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END
        AS correlation
FROM @reported_facts a JOIN @reported_facts b USING (facility_id)
WHERE a.measure_id < b.measure_id AND a.topic != b.topic
GROUP BY a.measure_id, b.measure_id HAVING hospitals >= 20
