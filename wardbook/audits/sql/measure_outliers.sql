WITH centred AS (
    SELECT facility_id, measure_id, value, median(value) OVER (PARTITION BY measure_id) AS median_value
    FROM @reported_facts
), scaled AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY measure_id) AS median_deviation FROM centred
)
SELECT *, 0.6745 * (value - median_value) / median_deviation AS robust_z
FROM scaled WHERE median_deviation > 0 AND abs(round(robust_z, 9)) > 3.5
