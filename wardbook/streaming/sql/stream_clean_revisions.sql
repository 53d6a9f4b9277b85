WITH cleaned AS (
    SELECT DISTINCT revision_id, @padded_id(facility_id) AS facility_id, topic,
        upper(topic) || '__' || @slug(code) AS measure_id,
        CASE WHEN withdrawn IS NOT true THEN @number(score) END AS value,
        withdrawn IS true AS withdrawn, revised_at, received_at
    FROM (SELECT *, @present(measure_id) AS code FROM score_revisions)
)
SELECT * FROM cleaned
WHERE facility_id IS NOT NULL AND measure_id IS NOT NULL AND revised_at IS NOT NULL
    AND topic IN ('Complications_and_Deaths', 'HAIs', 'Payment_and_Value_of_Care', 'Timely_and_Effective_Care')
