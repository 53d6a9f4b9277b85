-- Each topic's first row for each hospital.
SELECT facility_id, source_no, topic, @present(facility_name) AS hospital_name, @present(address) AS address,
    @present(city_town) AS city, @present(state) AS state, @present(zip_code) AS zip_code,
    @present(county_parish) AS county, @present(telephone_number) AS phone_number
FROM @source_rows
WHERE file_year = 2026 AND facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id, topic ORDER BY row_no) = 1
