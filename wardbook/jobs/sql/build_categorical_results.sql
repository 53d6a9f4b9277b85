WITH cells AS (
    SELECT 'COMPLICATIONS_AND_DEATHS' AS topic, row_no, facility_id AS raw_id, measure_id AS code, score,
        compared_to_national AS verdict
    FROM complications_2026
    UNION ALL SELECT 'HAIS', row_no, facility_id, measure_id, score, compared_to_national FROM infections_2026
    UNION ALL SELECT 'PAYMENT_AND_VALUE_OF_CARE', row_no, facility_id, measure_id, score, NULL FROM spending_2026
    UNION ALL SELECT 'TIMELY_AND_EFFECTIVE_CARE', row_no, facility_id, measure_id, score, NULL FROM timely_care_2026
), first_rows AS (
    SELECT @padded_id(raw_id) AS facility_id, topic || '__' || @slug(code) AS measure_id,
        CASE WHEN @number(score) IS NULL THEN @strip(score) END AS score_text, @strip(verdict) AS verdict_text
    FROM (SELECT * REPLACE (@present(code) AS code) FROM cells)
    QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id ORDER BY row_no) = 1
), gaps AS (
    SELECT unnest(['', 'Not Available', 'Not Applicable', 'N/A', 'Too Few to Report'])
)
SELECT facility_id, measure_id, 2026 AS file_year,
    CASE WHEN score_text NOT IN (FROM gaps) THEN score_text END AS score_label,
    CASE WHEN verdict_text NOT IN (FROM gaps) THEN verdict_text END AS compared_to_national
FROM first_rows
WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL
    AND (score_text NOT IN (FROM gaps) OR verdict_text NOT IN (FROM gaps))
