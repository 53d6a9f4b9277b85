SELECT facility_id, 'ARCHIVE2022_' || upper(metric) AS measure_id, 2022 AS file_year, @number(cell) AS value
FROM @archive_records UNPIVOT INCLUDE NULLS (cell FOR metric IN (COLUMNS('^mort_30_|_sir$')))
WHERE (topic = 'HAIs') = suffix(metric, '_sir')
