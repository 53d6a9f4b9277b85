WITH cohorts AS (
    SELECT measure_id, payment_reduction, count(*) AS size, avg(value) AS mean, var_samp(value) AS variance,
        min(value) < max(value) AS varies
    FROM @reported_facts JOIN @build_payment_reduction USING (facility_id)
    GROUP BY measure_id, payment_reduction HAVING size >= 2
)
SELECT measure_id, y.size AS n_yes, n.size AS n_no, y.mean AS mean_yes, n.mean AS mean_no,
    CASE WHEN y.varies OR n.varies THEN (y.mean - n.mean) / sqrt(y.variance / y.size + n.variance / n.size) END
        AS welch_t
FROM cohorts y JOIN cohorts n USING (measure_id)
WHERE y.payment_reduction = 'Yes' AND n.payment_reduction = 'No'
