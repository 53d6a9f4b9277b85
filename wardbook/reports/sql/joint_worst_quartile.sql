SELECT facility_id, hospital_name, state,
    max(value) FILTER (measure_id = 'HAIS__HAI_5_SIR') AS mrsa_sir,
    max(value) FILTER (measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_AMI') AS ami_mortality_rate
FROM @measure_quartiles JOIN @build_hospital_dimension USING (facility_id)
WHERE quartile = 1
GROUP BY ALL HAVING mrsa_sir IS NOT NULL AND ami_mortality_rate IS NOT NULL
