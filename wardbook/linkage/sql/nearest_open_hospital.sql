WITH sites AS (
    SELECT facility_id, in_2026_data, radians(b.lat) AS lat, radians(b.lon) AS lon
    FROM @backfill_beds_and_location b JOIN @build_hospital_dimension USING (facility_id)
    WHERE b.lat IS NOT NULL
), nearest AS (
    SELECT c.facility_id, o.facility_id AS nearest_facility_id,
        round(2 * 6371 * asin(least(1, sqrt(
            sin((o.lat - c.lat) / 2) ** 2 + cos(c.lat) * cos(o.lat) * sin((o.lon - c.lon) / 2) ** 2))), 3
        ) AS distance_km
    FROM sites c JOIN sites o ON abs(o.lat - c.lat) * 6371 <= 101
    WHERE c.in_2026_data = 0 AND o.in_2026_data = 1 AND distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY c.facility_id ORDER BY distance_km, o.facility_id) = 1
)
SELECT facility_id, nearest_facility_id, distance_km
FROM sites LEFT JOIN nearest USING (facility_id) WHERE in_2026_data = 0
