regexp_replace(@present($cell), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
