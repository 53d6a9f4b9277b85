WITH cuts AS (
    SELECT measure_id, min(value) AS cut_value FROM @measure_quartiles WHERE quartile = 1 GROUP BY measure_id
)
SELECT revision_id, facility_id, measure_id, f.value AS published_value, r.value AS new_value, cut_value, revised_at
FROM @stream_clean_revisions r JOIN @reported_facts f USING (facility_id, measure_id) JOIN cuts USING (measure_id)
WHERE is_headline AND f.value < cut_value AND r.value >= cut_value
