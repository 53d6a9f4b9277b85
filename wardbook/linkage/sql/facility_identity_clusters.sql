WITH RECURSIVE ties AS (
    SELECT facility_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS tie
    FROM @build_hospital_dimension WHERE length(tie) = 10 AND tie != repeat(tie[1], 10)
    UNION ALL
    SELECT facility_id, @slug(address) || ' ' || @slug(zip_code) FROM @build_hospital_dimension
), links AS (
    SELECT DISTINCT a.facility_id AS here, b.facility_id AS there FROM ties a JOIN ties b USING (tie)
), reachable(facility_id, reached) AS (
    SELECT facility_id, facility_id FROM @build_hospital_dimension
    UNION
    SELECT facility_id, there FROM reachable JOIN links ON reached = here
)
SELECT facility_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY facility_id
