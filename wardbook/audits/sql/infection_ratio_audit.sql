SELECT * EXCLUDE (state), CASE WHEN cases_expected > 0 THEN cases_seen / cases_expected END AS computed_ratio
FROM @infection_counts
WHERE cases_seen IS NOT NULL AND cases_expected IS NOT NULL AND published_ratio IS NOT NULL
    AND (computed_ratio IS NULL OR round(abs(computed_ratio - published_ratio), 9) > 0.001)
