SELECT measure_id, if(in_2026_data = 1, 'survived', 'closed') AS cohort, count(*) AS listed,
    count(value) AS reported, avg(value) AS mean_value, median(value) AS median_value
FROM @described_facts WHERE topic = 'Legacy_2011' AND in_2011_data = 1
GROUP BY ALL
