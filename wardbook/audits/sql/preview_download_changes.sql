SELECT measure_id, count(*) - count(o.file_year) AS inserted,
    count(o.file_year) FILTER (o.value IS NOT DISTINCT FROM n.value) AS confirmed,
    count(*) FILTER (o.value != n.value) AS changed,
    count(o.file_year) FILTER (o.value IS NULL AND n.value IS NOT NULL) AS filled,
    count(o.value) FILTER (n.value IS NULL) AS blanked, avg(n.value - o.value) AS mean_shift
FROM @refresh_facts_from_files n LEFT JOIN @build_measure_facts o USING (facility_id, measure_id)
WHERE source_file_id IS NOT NULL
GROUP BY measure_id
