SELECT state, condition_name, count(*) AS hospitals, avg(rate_2011) AS mean_2011, avg(rate_2026) AS mean_2026,
    count(*) FILTER (rate_2026 > rate_2011) AS rose, count(*) FILTER (rate_2026 < rate_2011) AS fell,
    count(*) FILTER (rate_2026 = rate_2011) AS unchanged
FROM @era_pairs JOIN @build_hospital_dimension USING (facility_id)
GROUP BY state, condition_name HAVING hospitals >= 5
