-- Each hospital's death rate and its quartile in both eras, per condition.
SELECT condition_name, facility_id, earlier.value AS rate_2011, later.value AS rate_2026,
    earlier.quartile AS quartile_2011, later.quartile AS quartile_2026
FROM (VALUES ('heart_attack', 'AMI'), ('heart_failure', 'HF'), ('pneumonia', 'PNEU')) c(condition_name, code)
JOIN @measure_quartiles earlier ON earlier.measure_id = 'LEGACY2011_MORTALITY_' || upper(condition_name)
JOIN @measure_quartiles later USING (facility_id)
WHERE later.measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_' || code
