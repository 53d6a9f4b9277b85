SELECT facility_id, topic AS source_topic, (count(*) OVER (PARTITION BY facility_id))::INT AS sources,
    (address IS NOT NULL)::INT + (zip_code IS NOT NULL)::INT AS completeness,
    hospital_name, address, city, state, zip_code, county, phone_number
FROM @contact_offers
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY completeness DESC, source_no DESC) = 1
