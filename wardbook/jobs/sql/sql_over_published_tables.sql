SELECT measure_id, hospital_type, measure_name, file_year,
    count(*) AS listed, count(value) AS reported, avg(value) AS mean_value
FROM @described_facts WHERE contains(measure_id, 'MORT')
GROUP BY ALL
