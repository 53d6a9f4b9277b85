-- The eight extracts, in source order.
SELECT * FROM (VALUES
    (-1, 'directory_2011', NULL, 2011, false, []),
    (0, 'outcomes_2011', 'Legacy_2011', 2011, false, [
        'Mortality Heart Attack', 'Mortality Heart Failure', 'Mortality Pneumonia',
        'Readmission Heart Attack', 'Readmission Heart Failure', 'Readmission Pneumonia']),
    (1, 'complications_2026', 'Complications_and_Deaths', 2026, true,
        ['Denominator', 'Score', 'Lower Estimate', 'Higher Estimate']),
    (2, 'infections_2026', 'HAIs', 2026, true, ['Score']),
    (3, 'readmissions_2026', 'Readmissions_Reduction_Program', 2026, true, [
        'Number of Discharges', 'Excess Readmission Ratio', 'Predicted Readmission Rate',
        'Expected Readmission Rate', 'Number of Readmissions']),
    (4, 'spending_2026', 'Payment_and_Value_of_Care', 2026, true, ['Score']),
    (5, 'timely_care_2026', 'Timely_and_Effective_Care', 2026, true, ['Score', 'Sample']),
    (6, 'hac_program_2026', 'HAC_Reduction_Program', 2026, false, [
        'PSI 90 Composite Value', 'PSI 90 W Z Score', 'CLABSI SIR', 'CLABSI W Z Score', 'CAUTI SIR',
        'CAUTI W Z Score', 'SSI SIR', 'SSI W Z Score', 'CDI SIR', 'CDI W Z Score', 'MRSA SIR',
        'MRSA W Z Score', 'Total HAC Score'])
) AS sources(source_no, source_table, topic, file_year, is_long, metric_headers)
