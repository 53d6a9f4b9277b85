WITH classed AS (
    SELECT source_table, metric, cell,
        CASE
            WHEN value IS NOT NULL THEN 'number'
            WHEN @present(cell) IS NULL THEN 'missing'
            WHEN @strip(cell) IN ('', 'Not Available', 'Not Applicable', 'N/A', 'Too Few to Report') THEN 'gap'
            ELSE 'junk'
        END AS kind
    FROM @metric_cells
), commonest AS (
    SELECT source_table, metric, cell AS top_unparsable
    FROM classed WHERE kind = 'junk'
    GROUP BY source_table, metric, cell
    QUALIFY row_number() OVER (PARTITION BY source_table, metric ORDER BY count(*) DESC, cell) = 1
)
SELECT source_table, metric AS column_name, count(kind) AS cells, count(*) FILTER (kind = 'number') AS numbers,
    count(*) FILTER (kind = 'missing') AS missing, count(*) FILTER (kind = 'gap') AS sentinels,
    count(*) FILTER (kind = 'junk') AS unparsable, top_unparsable
FROM @source_metrics LEFT JOIN classed USING (source_table, metric) LEFT JOIN commonest USING (source_table, metric)
GROUP BY ALL
