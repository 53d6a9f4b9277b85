SELECT facility_id, condition_name, max(value) FILTER (file_year = 2011) AS rate_2011,
    max(value) FILTER (file_year = 2022) AS rate_2022, max(value) FILTER (file_year = 2026) AS rate_2026,
    round(regr_slope(value, file_year)::DECIMAL(38, 9), 4)::DOUBLE AS slope_per_year
FROM (SELECT * FROM @build_measure_facts UNION ALL SELECT * FROM @load_archive_snapshot)
JOIN (VALUES ('heart_attack', 'AMI'), ('heart_failure', 'HF')) c(condition_name, code) ON measure_id IN (
    'LEGACY2011_MORTALITY_' || upper(condition_name), 'ARCHIVE2022_MORT_30_' || code,
    'COMPLICATIONS_AND_DEATHS__MORT_30_' || code)
GROUP BY facility_id, condition_name HAVING count(value) >= 2
