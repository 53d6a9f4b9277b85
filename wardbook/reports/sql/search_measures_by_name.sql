SELECT name_pattern, measure_id, measure_name, topic, count(value) AS reported, avg(value) AS mean_value
FROM (SELECT unnest(['AMI%', 'Heart failure%', '%COPD%', '%stroke%']) AS name_pattern)
JOIN @build_measure_catalog ON regexp_replace(measure_name, '[^[:ascii:]]', '?', 'g') ILIKE name_pattern
LEFT JOIN @build_measure_facts USING (measure_id)
GROUP BY ALL
