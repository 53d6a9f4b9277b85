WITH rates AS (
    SELECT state, value, round((avg(value) OVER ())::DECIMAL(38, 9), 2) AS nation_mean
    FROM @upsert_score_revisions JOIN @build_hospital_dimension USING (facility_id)
    WHERE measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_AMI' AND value IS NOT NULL
), states AS (
    SELECT state, nation_mean, round(avg(value)::DECIMAL(38, 9), 2) AS state_mean, count(*) AS hospitals_reporting
    FROM rates GROUP BY state, nation_mean HAVING count(*) >= 5
)
SELECT state, state_mean::DOUBLE AS avg_mortality_rate, hospitals_reporting, nation_mean::DOUBLE AS national_avg,
    (state_mean - nation_mean)::DOUBLE AS diff_vs_national,
    (rank() OVER (ORDER BY state_mean DESC))::INT AS worst_to_best_rank
FROM states
