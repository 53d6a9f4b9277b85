SELECT facility_id, state, regexp_extract(measure_id, '^HAIS__(.+)_(SEEN|DUE|SIR)$', 1) AS infection,
    max(value) FILTER (suffix(measure_id, '_SEEN')) AS cases_seen,
    max(value) FILTER (suffix(measure_id, '_DUE')) AS cases_expected,
    max(value) FILTER (suffix(measure_id, '_SIR')) AS published_ratio
FROM @reported_facts WHERE infection != ''
GROUP BY ALL
