SELECT facility_id, hospital_name, state, hospital_ownership, payment_reduction,
    max(value) FILTER (measure_id = 'LEGACY2011_MORTALITY_HEART_ATTACK') AS ami_mortality_2011,
    max(value) FILTER (measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_AMI') AS ami_mortality,
    max(value) FILTER (measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_HF') AS hf_mortality,
    max(value) FILTER (measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_COPD') AS copd_mortality,
    max(value) FILTER (measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_STK') AS stroke_mortality,
    max(value) FILTER (measure_id = 'HAIS__HAI_1_SIR') AS clabsi_sir,
    max(value) FILTER (measure_id = 'HAIS__HAI_2_SIR') AS cauti_sir,
    max(value) FILTER (measure_id = 'HAIS__HAI_5_SIR') AS mrsa_sir,
    max(value) FILTER (measure_id = 'HAC_REDUCTION_PROGRAM__TOTAL_HAC_SCORE') AS total_hac_score,
    count(measure_id) AS measures_listed, count(value) AS measures_reported
FROM @build_hospital_dimension
LEFT JOIN @build_payment_reduction USING (facility_id) LEFT JOIN @build_measure_facts USING (facility_id)
GROUP BY ALL
