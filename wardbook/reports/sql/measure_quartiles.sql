SELECT facility_id, measure_id, value, row_number() OVER highest_first AS place,
    (ntile(4) OVER highest_first)::INT AS quartile
FROM @build_measure_facts WHERE value IS NOT NULL
WINDOW highest_first AS (PARTITION BY measure_id ORDER BY value DESC, facility_id)
