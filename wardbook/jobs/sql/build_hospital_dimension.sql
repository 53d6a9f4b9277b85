SELECT facility_id, coalesce(n.hospital_name, o.hospital_name) AS hospital_name,
    coalesce(n.address, o.address) AS address, coalesce(n.city, o.city) AS city,
    coalesce(n.state, o.state) AS state, coalesce(n.zip_code, o.zip_code) AS zip_code,
    coalesce(n.county, o.county) AS county, coalesce(n.phone_number, o.phone_number) AS phone_number,
    hospital_type, hospital_ownership, emergency_services,
    NULL::DOUBLE AS beds, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
    (o.facility_id IS NOT NULL)::INT AS in_2011_data, (n.facility_id IS NOT NULL)::INT AS in_2026_data,
    (facility_id IN (
        SELECT facility_id FROM @contact_offers GROUP BY facility_id HAVING count(DISTINCT hospital_name) > 1
    ))::INT AS has_name_conflict_2026
FROM @most_complete_record n FULL JOIN @clean_directory o USING (facility_id)
