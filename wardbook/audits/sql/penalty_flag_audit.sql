SELECT facility_id, payment_reduction, value AS total_score, min(value) FILTER (quartile = 1) OVER () AS cut_value
FROM @measure_quartiles JOIN @build_payment_reduction USING (facility_id)
WHERE measure_id = 'HAC_REDUCTION_PROGRAM__TOTAL_HAC_SCORE'
QUALIFY CASE payment_reduction WHEN 'Yes' THEN value < cut_value WHEN 'No' THEN value > cut_value END
