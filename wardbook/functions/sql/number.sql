nullif(nullif(
    TRY_CAST(regexp_extract(@strip($cell), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE),
    'inf'::DOUBLE), '-inf'::DOUBLE)
