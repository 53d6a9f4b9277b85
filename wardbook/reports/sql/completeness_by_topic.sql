SELECT topic, file_year, count(*) AS total_cells, count(value) AS reported, total_cells - reported AS missing,
    round((100 * missing / total_cells)::DECIMAL(38, 9), 1)::DOUBLE AS pct_missing
FROM @described_facts
GROUP BY topic, file_year
