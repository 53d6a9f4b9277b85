SELECT source_table, topic, file_year, is_long, header, lower(replace(header, ' ', '_')) AS metric
FROM (SELECT *, unnest(metric_headers) AS header FROM @source_list)
