SELECT facility_id, file_year, @present(payment_reduction) AS payment_reduction
FROM @source_rows
WHERE source_table = 'hac_program_2026' AND facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY row_no) = 1
