WITH split AS (
    SELECT *, regexp_extract(@strip(hospital), '(?s)^(.*)\(([^()]*)\)$', ['name', 'id']) AS parts
    FROM archive_2022
    WHERE topic IN ('Complications_and_Deaths', 'HAIs')
), parts AS (
    -- The space keeps a part such as NA from being taken for a missing cell.
    SELECT *, ' ' || parts.name AS name_part, ' ' || parts.id AS id_part FROM split
)
SELECT @padded_id(id_part) AS facility_id, @strip(name_part) AS hospital_name,
    * REPLACE (@ownership_label(hospital_ownership) AS hospital_ownership)
FROM parts
WHERE facility_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY facility_id, topic ORDER BY row_no) = 1
