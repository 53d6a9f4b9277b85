SELECT hospital_ownership, count(DISTINCT facility_id) AS num_hospitals,
    round((avg(score) FILTER (name ILIKE 'AMI%'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_ami_mortality,
    round((avg(score) FILTER (name ILIKE 'Heart failure%'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_hf_mortality,
    round((avg(score) FILTER (name ILIKE '%COPD%'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_copd_mortality,
    round((avg(score) FILTER (name ILIKE '%stroke%'))::DECIMAL(38, 9), 2)::DOUBLE AS avg_stroke_mortality
FROM (
    SELECT *, measure_name AS name, CASE WHEN len(split(measure_id, '__')) = 2 THEN value END AS score
    FROM @described_facts
)
WHERE topic = 'Complications_and_Deaths' AND hospital_ownership IS NOT NULL
GROUP BY ALL HAVING num_hospitals >= 20
