WITH slugs AS (
    SELECT facility_id, in_2011_data, in_2026_data, @slug(state) AS state, @slug(city) AS city,
        @slug(hospital_name) AS name, @slug(address) AS address
    FROM @build_hospital_dimension
)
SELECT o.facility_id AS old_facility_id, n.facility_id AS new_facility_id,
    levenshtein(o.name, n.name)::INT AS name_distance, coalesce(o.address = n.address, false) AS same_address
FROM slugs o JOIN slugs n USING (state, city)
WHERE o.in_2026_data = 0 AND n.in_2011_data = 0 AND name_distance <= 3
