WITH months AS (
    SELECT DISTINCT date_trunc('month', revised_at)::DATE AS month_start FROM @stream_clean_revisions
), versions AS (
    SELECT facility_id, measure_id, value, revised_at, revision_id
    FROM @stream_clean_revisions SEMI JOIN @build_hospital_dimension USING (facility_id)
    UNION ALL SELECT facility_id, measure_id, value, NULL, NULL FROM @build_measure_facts
), standing AS (
    SELECT * FROM months JOIN versions ON revised_at IS NULL OR revised_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (
        PARTITION BY month_start, facility_id, measure_id ORDER BY revised_at DESC NULLS LAST, revision_id DESC) = 1
)
SELECT month_start, measure_id, count(*) AS reported, count(revision_id) AS revised, avg(value) AS mean_value
FROM standing WHERE value IS NOT NULL
GROUP BY month_start, measure_id
