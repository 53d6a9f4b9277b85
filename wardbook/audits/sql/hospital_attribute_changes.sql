WITH records AS (
    SELECT 2011 AS era, facility_id, hospital_name, address, city, state, phone_number FROM @clean_directory
    UNION ALL SELECT 2026, facility_id, hospital_name, address, city, state, phone_number FROM @most_complete_record
), cells AS (
    SELECT *, nullif(upper(regexp_replace(cell, '[^A-Za-z0-9]', '', 'g')), '') AS reduced
    FROM records UNPIVOT (cell FOR attribute_name IN (hospital_name, address, city, state, phone_number))
)
SELECT facility_id, attribute_name, arg_min(cell, era) AS value_2011, arg_max(cell, era) AS value_2026
FROM cells
GROUP BY facility_id, attribute_name HAVING count(DISTINCT reduced) = 2
