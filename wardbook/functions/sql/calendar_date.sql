CASE WHEN regexp_full_match(@strip($cell), '\d\d/\d\d/[1-9]\d{3}|[1-9]\d{3}-\d\d-\d\d')
    THEN try_strptime(@strip($cell), ['%m/%d/%Y', '%Y-%m-%d'])::DATE END
