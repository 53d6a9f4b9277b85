regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(@tidy($cell), '[\t-\r\x85\pZ]+', ' ', 'g'),
    '^Government-(Hospital District or Authority|Local|State|Federal)$', 'Government - \1'),
    '^Government Federal$', 'Government - Federal'),
    '^Voluntary non-profit(?: - |-)(Private|Church|Other)$', 'Voluntary Non-Profit - \1')
