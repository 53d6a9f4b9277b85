WITH kept AS (
    SELECT topic, code_slug, facility_id, score, footnote
    FROM @source_rows WHERE source_no != 3 AND facility_id IS NOT NULL AND code_slug IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, code_slug, facility_id ORDER BY row_no) = 1
), gaps AS (
    SELECT *, count(*) OVER (PARTITION BY topic, code_slug) AS all_gaps FROM kept WHERE @number(score) IS NULL
), codes AS (
    -- The space keeps a piece such as NA from being taken for a missing cell.
    SELECT DISTINCT topic, code_slug, facility_id, @strip(piece) AS footnote_code
    FROM (SELECT *, ' ' || unnest(split(@present(footnote), ',')) AS piece FROM gaps)
    WHERE footnote_code != ''
)
SELECT topic, code_slug, footnote_code, count(*) AS hospitals, count(*) / all_gaps AS share
FROM gaps LEFT JOIN codes USING (topic, code_slug, facility_id)
GROUP BY topic, code_slug, footnote_code, all_gaps
