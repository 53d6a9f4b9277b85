SELECT measure_id, count(facility_id) AS facts, count(value) AS reported,
    CASE WHEN count(topic) = 0 THEN 'unknown' WHEN reported = 0 THEN 'no_values' ELSE 'ok' END AS status
FROM (
    SELECT unnest(
        ['LEGACY2011_MORTALITY_HEART_ATTACK', 'COMPLICATIONS_AND_DEATHS__AMI_30_DAY_MORTALITY_RATE_MORT_30_AMI']
        || ['COMPLICATIONS_AND_DEATHS__MORT_30_' || code FOR code IN ['AMI', 'HF', 'COPD', 'STK']]
        || ['HAIS__' || code || '_SIR' FOR code IN ['HAI_1', 'HAI_2', 'HAI_5', 'CLABSI', 'CAUTI', 'MRSA']]
    ) AS measure_id
)
LEFT JOIN @build_measure_catalog USING (measure_id) LEFT JOIN @build_measure_facts USING (measure_id)
GROUP BY measure_id
