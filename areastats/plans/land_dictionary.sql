-- Parsed dictionary: path, depth, table and race group.
SELECT survey, year, name AS variable, split_part(name, '_', 1) AS table_id, label,
       string_split(replace(label, ':', ''), '!!') AS path,
       len(string_split(replace(label, ':', ''), '!!')) AS depth, concept,
       list_filter(regexp_extract_all(concept, '\(([^()]*)\)', 1), lambda g: NOT contains(g, 'DOLLARS'))[-1] AS race_group
FROM acs_dictionary
