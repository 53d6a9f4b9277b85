nullif(upper(trim(regexp_replace($cell, '[^A-Za-z0-9]+', '_', 'g'), '_')), '')
