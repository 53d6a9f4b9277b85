(repeat('0', greatest(6 - length(@strip($cell)), 0)) || nullif(@strip($cell), ''))
