WITH parsed AS (
    SELECT facility_id, row_no, hospital_ownership AS label,
        @number(beds) AS bed_count, @number(lat) AS north, @number(lon) AS east
    FROM @archive_records
), archived AS (
    SELECT facility_id, arg_min(bed_count, row_no) FILTER (bed_count > 0) AS beds,
        arg_min(north, row_no) FILTER (abs(north) <= 90 AND abs(east) <= 180) AS lat,
        arg_min(east, row_no) FILTER (abs(north) <= 90 AND abs(east) <= 180) AS lon,
        arg_min(label, row_no) FILTER (label IS NOT NULL) AS first_label
    FROM parsed GROUP BY facility_id
)
SELECT facility_id, a.beds, a.lat, a.lon, coalesce(h.hospital_ownership, first_label) AS hospital_ownership,
    CASE WHEN h.hospital_ownership IS NOT NULL THEN 2011 WHEN first_label IS NOT NULL THEN 2022 END
        AS ownership_year
FROM @build_hospital_dimension h LEFT JOIN archived a USING (facility_id)
