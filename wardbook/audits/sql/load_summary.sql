SELECT 'hospital_measures' AS table_name, count(*) AS row_count, count(*) - count(value) AS null_values,
    round((100 * null_values / nullif(row_count, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_null
FROM @build_measure_facts
UNION ALL SELECT 'hospitals', count(*), NULL, NULL FROM @build_hospital_dimension
UNION ALL SELECT 'measures', count(*), NULL, NULL FROM @build_measure_catalog
UNION ALL SELECT 'hac_payment_reduction', count(*), NULL, NULL FROM @build_payment_reduction
