WITH instants AS (
    SELECT * FROM @stream_clean_revisions
    QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, revised_at ORDER BY revision_id DESC) = 1
), turns AS (
    SELECT * FROM instants
    WINDOW score AS (PARTITION BY facility_id, measure_id ORDER BY revised_at)
    QUALIFY withdrawn OR lag(withdrawn, 1, true) OVER score OR value IS DISTINCT FROM lag(value) OVER score
)
SELECT facility_id, measure_id, revised_at AS valid_from,
    lead(revised_at) OVER (PARTITION BY facility_id, measure_id ORDER BY revised_at) AS valid_to, value, revision_id
FROM turns
QUALIFY NOT withdrawn
