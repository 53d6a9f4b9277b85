SELECT facility_id, d.hospital_name, d.hospital_ownership AS deaths_ownership,
    i.hospital_ownership AS infections_ownership
FROM @archive_records d JOIN @archive_records i USING (facility_id)
WHERE d.topic = 'Complications_and_Deaths' AND i.topic = 'HAIs' AND d.hospital_ownership != i.hospital_ownership
