SELECT facility_id, measure_id, hospital_type, value, count(*) OVER alike AS peers,
    avg(value) OVER alike AS peer_mean, percent_rank() OVER (alike ORDER BY value) AS share_below
FROM @reported_facts WHERE is_headline
WINDOW alike AS (PARTITION BY measure_id, hospital_type)
