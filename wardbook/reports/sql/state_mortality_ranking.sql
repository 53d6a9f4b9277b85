SELECT state, state_avg AS avg_mortality_rate, hospitals_reporting, national_avg, diff_vs_national,
    high_to_low_rank AS worst_to_best_rank
FROM @state_rankings_all_measures WHERE measure_id = 'COMPLICATIONS_AND_DEATHS__MORT_30_AMI'
