WITH coded AS (
    SELECT topic, raw_code, code_slug, facility_id,
        count(DISTINCT raw_code) OVER (PARTITION BY topic, code_slug) AS spellings,
        count(DISTINCT raw_code) OVER (PARTITION BY topic, code_slug, facility_id) AS own_spellings
    FROM @source_rows WHERE code_slug IS NOT NULL
)
SELECT topic, raw_code, code_slug, count(*) AS row_count,
    count(DISTINCT facility_id) FILTER (own_spellings > 1) AS clashing_facilities
FROM coded WHERE spellings > 1
GROUP BY ALL
