WITH states AS (
    SELECT state, infection, count(*) AS hospitals, sum(cases_seen) AS cases_seen,
        sum(cases_expected) AS cases_expected
    FROM @infection_counts WHERE cases_seen IS NOT NULL AND cases_expected > 0
    GROUP BY state, infection
)
SELECT *, cases_seen / cases_expected AS pooled_ratio,
    sum(cases_seen) OVER nation / sum(cases_expected) OVER nation AS national_ratio
FROM states
WINDOW nation AS (PARTITION BY infection)
