SELECT condition_name, quartile_2011, quartile_2026, count(*) AS hospitals,
    count(*) / sum(count(*)) OVER (PARTITION BY condition_name, quartile_2011) AS share
FROM @era_pairs
GROUP BY condition_name, quartile_2011, quartile_2026
