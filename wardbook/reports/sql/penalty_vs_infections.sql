SELECT payment_reduction, count(*) AS num_hospitals,
    round(avg(clabsi_sir)::DECIMAL(38, 9), 3)::DOUBLE AS avg_clabsi_sir,
    round(avg(cauti_sir)::DECIMAL(38, 9), 3)::DOUBLE AS avg_cauti_sir,
    round(avg(mrsa_sir)::DECIMAL(38, 9), 3)::DOUBLE AS avg_mrsa_sir
FROM @hospital_scorecard WHERE payment_reduction IS NOT NULL
GROUP BY ALL
