WITH files AS (
    SELECT file_id, source_no, metric_headers
    FROM extract_files JOIN @validate_extract_files USING (file_id) JOIN @source_list USING (topic)
    WHERE status = 'ok'
), metrics AS (
    SELECT file_id, unnest(metric_headers) AS header_name FROM files WHERE source_no = 3
    UNION ALL
    SELECT file_id, header_name
    FROM files JOIN @download_headers USING (file_id)
    WHERE source_no != 3 AND header_name NOT IN ('', 'Facility ID', 'Facility Name', 'State')
        AND header_name NOT LIKE 'Unnamed%'
        AND CASE WHEN source_no = 6
            THEN header_name NOT IN ('Fiscal Year', 'Payment Reduction')
                AND NOT regexp_matches(header_name, '(Footnote|Start Date|End Date)$')
            ELSE header_name NOT IN (
                'Address', 'City/Town', 'ZIP Code', 'County/Parish', 'Telephone Number', 'Measure ID',
                'Measure Name', 'Condition', 'Compared to National', 'Footnote', 'Start Date', 'End Date')
        END
)
SELECT file_id, header_name, coalesce(@slug(header_name), '') AS header_slug, column_no
FROM metrics LEFT JOIN @download_headers USING (file_id, header_name)
