SELECT revised_at::DATE AS revised_day, topic, count(*) AS revisions, count(*) FILTER (withdrawn) AS withdrawals,
    count(value) AS reported, count(*) FILTER (NOT withdrawn AND value IS NULL) AS missing,
    round((100 * missing / nullif(reported + missing, 0))::DECIMAL(38, 9), 1)::DOUBLE AS pct_missing
FROM @stream_clean_revisions
GROUP BY revised_day, topic
