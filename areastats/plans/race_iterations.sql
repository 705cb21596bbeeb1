-- Race group of every race-iterated table.
SELECT survey, year, split_part(name, '_', 1) AS table_id, substr(split_part(name, '_', 1), 7, 1) AS iteration,
       min(regexp_replace(list_filter(regexp_extract_all(concept, '\(([^()]*)\)', 1), lambda g: NOT contains(g, 'DOLLARS'))[-1], ' HOUSEHOLDER$', '')) AS race
FROM acs_dictionary
WHERE regexp_full_match(split_part(name, '_', 1), '.{6}[A-I]')
GROUP BY ALL
