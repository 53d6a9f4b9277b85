WITH identified AS (
    SELECT *, CASE WHEN @tidy(provider_number) IS NOT NULL THEN @padded_id(provider_number) END AS facility_id
    FROM directory_2011
)
SELECT facility_id, @tidy(hospital_name) AS hospital_name, @tidy(address_1) AS address, @tidy(city) AS city,
    @tidy(state) AS state, @tidy(zip_code) AS zip_code,
    -- DuckDB upper-cases letter by letter, and this letter becomes two.
    upper(replace(@tidy(county), 'ß', 'SS')) AS county,
    @tidy(phone_number) AS phone_number, @tidy(hospital_type) AS hospital_type,
    @ownership_label(hospital_ownership) AS hospital_ownership,
    CASE @tidy(emergency_services) WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS emergency_services
FROM identified
WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY row_no) = 1
