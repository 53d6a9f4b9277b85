WITH RECURSIVE population AS (
    SELECT facility_id, state, hospital_type, count(*) OVER (PARTITION BY state) AS state_total,
        count(*) OVER (PARTITION BY hospital_type) AS type_total
    FROM @build_hospital_dimension WHERE in_2011_data = 1
), raked AS (
    SELECT population.*, rate_2011, rate_2026, 0 AS step, 1::DOUBLE AS weight
    FROM population JOIN @era_pairs USING (facility_id) WHERE condition_name = 'heart_attack'
    UNION ALL
    SELECT * REPLACE (step + 1 AS step, weight * if(step % 2 = 0,
        state_total / sum(weight) OVER (PARTITION BY state),
        type_total / sum(weight) OVER (PARTITION BY hospital_type)) AS weight)
    FROM raked WHERE step < 40
)
SELECT facility_id, state, hospital_type, rate_2011, rate_2026, weight FROM raked WHERE step = 40
