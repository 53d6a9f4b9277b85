SELECT raw_ownership, @ownership_label(raw_ownership) AS hospital_ownership, count(*) AS row_count
FROM (SELECT @present(hospital_ownership) AS raw_ownership FROM directory_2011)
GROUP BY raw_ownership
