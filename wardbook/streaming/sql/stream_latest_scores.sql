SELECT facility_id, measure_id, value, revision_id, revised_at, count(*) OVER score AS revisions
FROM @stream_clean_revisions
WINDOW score AS (PARTITION BY facility_id, measure_id)
QUALIFY row_number() OVER (score ORDER BY revised_at DESC, revision_id DESC) = 1 AND NOT withdrawn
