SELECT hospital_ownership, count(DISTINCT facility_id) AS num_hospitals,
    round((avg(value) FILTER (code = 'MORT_30_AMI'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_ami_mortality,
    round((avg(value) FILTER (code = 'MORT_30_HF'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_hf_mortality,
    round((avg(value) FILTER (code = 'MORT_30_COPD'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_copd_mortality,
    round((avg(value) FILTER (code = 'MORT_30_STK'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_stroke_mortality
FROM (SELECT *, regexp_replace(measure_id, '^COMPLICATIONS_AND_DEATHS__', '') AS code FROM @described_facts)
WHERE topic = 'Complications_and_Deaths' AND hospital_ownership IS NOT NULL
GROUP BY ALL HAVING num_hospitals >= 20
