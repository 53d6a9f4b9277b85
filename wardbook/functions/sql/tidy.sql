nullif(nullif(@strip($cell), ''), 'nan')
