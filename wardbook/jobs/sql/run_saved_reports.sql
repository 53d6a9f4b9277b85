SELECT 'state_mortality_ranking' AS report_name, count(*) AS row_count FROM @state_mortality_ranking
UNION ALL SELECT 'then_vs_now', count(*) FROM @then_vs_now
UNION ALL SELECT 'joint_worst_quartile', count(*) FROM @joint_worst_quartile
UNION ALL SELECT 'ownership_outcomes', count(*) FROM @ownership_outcomes
UNION ALL SELECT 'completeness_by_topic', count(*) FROM @completeness_by_topic
UNION ALL SELECT 'penalty_vs_infections', count(*) FROM @penalty_vs_infections
UNION ALL SELECT 'name_conflict_audit', count(*) FROM @name_conflict_audit
UNION ALL SELECT 'topic_coverage_by_state', count(*) FROM @topic_coverage_by_state
