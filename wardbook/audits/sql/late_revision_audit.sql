WITH timed AS (
    SELECT topic, received_at::DATE AS received_day, (epoch_us(received_at) - epoch_us(revised_at)) / 1e6 AS delay,
        EXISTS (
            SELECT 1 FROM @stream_clean_revisions o
            WHERE o.facility_id = r.facility_id AND o.measure_id = r.measure_id AND o.received_at < r.received_at
                AND (o.revised_at, o.revision_id) > (r.revised_at, r.revision_id)
        ) AS is_outdated
    FROM @stream_clean_revisions r
)
SELECT topic, received_day, count(*) AS revisions, count(*) FILTER (delay > 86400) AS late,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (is_outdated) AS outdated, max(delay) AS max_delay_seconds
FROM timed
GROUP BY topic, received_day
