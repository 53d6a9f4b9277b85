WITH cells AS (
    SELECT *, count(DISTINCT cell) OVER (PARTITION BY facility_id, attribute_name, topic) > 1 AS topic_disagrees
    FROM (
        SELECT facility_id, topic, facility_name, address, city_town, state, zip_code, county_parish,
            telephone_number
        FROM @source_rows WHERE file_year = 2026 AND facility_id IS NOT NULL
    ) UNPIVOT (cell FOR attribute_name IN (COLUMNS(* EXCLUDE (facility_id, topic))))
    WHERE @present(cell) IS NOT NULL
), tallies AS (
    SELECT facility_id, attribute_name, cell, count(*) AS uses, bool_or(topic_disagrees) AS topic_disagrees
    FROM cells GROUP BY ALL
)
SELECT facility_id, attribute_name, count(*) AS distinct_values,
    first(cell ORDER BY uses DESC, cell) AS top_value, max(uses) AS top_rows,
    bool_or(topic_disagrees) AS within_topic
FROM tallies
GROUP BY facility_id, attribute_name HAVING distinct_values > 1
