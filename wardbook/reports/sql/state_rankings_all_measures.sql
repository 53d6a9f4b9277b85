WITH states AS (
    SELECT measure_id, state, round(avg(value)::DECIMAL(38, 9), 2) AS state_mean, count(*) AS hospitals_reporting
    FROM @reported_facts GROUP BY measure_id, state HAVING count(*) >= 5
), nation AS (
    SELECT measure_id, round(avg(value)::DECIMAL(38, 9), 2) AS nation_mean FROM @reported_facts GROUP BY measure_id
)
SELECT measure_id, state, state_mean::DOUBLE AS state_avg, hospitals_reporting,
    nation_mean::DOUBLE AS national_avg, (state_mean - nation_mean)::DOUBLE AS diff_vs_national,
    (rank() OVER (PARTITION BY measure_id ORDER BY state_mean DESC))::INT AS high_to_low_rank
FROM states JOIN nation USING (measure_id)
