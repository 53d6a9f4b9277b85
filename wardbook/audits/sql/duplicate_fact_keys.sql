SELECT facility_id, measure_id, count(*) AS copies,
    count(DISTINCT value) + (count(value) < count(*))::INT AS distinct_values,
    first(value ORDER BY row_no) AS kept_value, last(value ORDER BY row_no) AS latest_value
FROM @metric_cells WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
GROUP BY facility_id, measure_id HAVING copies > 1
