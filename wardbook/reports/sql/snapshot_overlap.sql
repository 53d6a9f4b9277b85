SELECT if(grouping(state) = 1, 'all', 'state') AS grain, state, count(*) AS hospitals,
    count(*) FILTER (in_2011_data = 1) AS in_2011, count(*) FILTER (in_2026_data = 1) AS in_2026,
    count(*) FILTER (in_2011_data = 1 AND in_2026_data = 1) AS in_both,
    count(*) FILTER (in_2026_data = 0) AS only_2011, count(*) FILTER (in_2011_data = 0) AS only_2026,
    count(*) FILTER (has_name_conflict_2026 = 1) AS name_conflicts
FROM @build_hospital_dimension
GROUP BY ROLLUP (state)
