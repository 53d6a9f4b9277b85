SELECT source_table, raw_id, facility_id, count(*) AS row_count
FROM @source_rows WHERE raw_id IS DISTINCT FROM facility_id
GROUP BY ALL
