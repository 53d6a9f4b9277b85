SELECT measure_id, state,
    (row_number() OVER (PARTITION BY measure_id, state ORDER BY value DESC, facility_id))::INT AS place,
    facility_id, hospital_name, value
FROM @reported_facts WHERE is_headline
QUALIFY place <= 5
