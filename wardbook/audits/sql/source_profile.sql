SELECT source_table, count(row_no) AS row_count, count(DISTINCT facility_id) AS facilities,
    CASE WHEN is_long THEN count(DISTINCT raw_code) END AS codes,
    CASE WHEN is_long THEN count(DISTINCT code_slug) END AS code_slugs,
    len(metric_headers)::INT AS metric_columns
FROM @source_list LEFT JOIN @source_rows USING (source_table, is_long)
GROUP BY source_table, is_long, metric_headers
