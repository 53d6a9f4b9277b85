SELECT r.measure_id, ['county', 'state', 'nation'][1 + grouping(state) + grouping(county)] AS grain,
    state, county, count(*) AS hospitals, sum(d.value) AS cases,
    sum(r.value * d.value) / sum(d.value) AS weighted_rate, avg(r.value) AS plain_rate
FROM @reported_facts r
JOIN @build_measure_facts d ON d.facility_id = r.facility_id AND d.measure_id = r.measure_id || '__DENOMINATOR'
WHERE is_headline AND d.value > 0
GROUP BY r.measure_id, ROLLUP (state, county)
