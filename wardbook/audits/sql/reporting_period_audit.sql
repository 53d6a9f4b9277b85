WITH periods AS (
    SELECT topic, code_slug, @calendar_date(start_date) AS start_date, @calendar_date(end_date) AS end_date,
        count(*) AS row_count
    FROM @source_rows WHERE code_slug IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY topic, code_slug) AS share FROM periods
