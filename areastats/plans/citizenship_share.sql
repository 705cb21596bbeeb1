-- Percent by citizenship status per geography.
WITH cells AS (
    SELECT survey, year, geo_level, geoid, name, table_id, variable, estimate, moe, fetched_at
    FROM (
        SELECT survey, year, geo_level, geoid, name, table_id, variable,
               CASE WHEN estimate >= -100000000 THEN estimate END AS estimate,
               CASE WHEN moe >= -100000000 THEN moe END AS moe,
               fetched_at,
               row_number() OVER (PARTITION BY survey, year, geoid, variable
                                  ORDER BY fetched_at DESC) AS rn
        FROM acs_estimates
        WHERE survey = 'acs5' AND year = 2019 AND table_id = 'B05001'
    ) WHERE rn = 1
),
labels AS (
    SELECT year, name AS variable, label, concept,
           string_split(replace(label, ':', ''), '!!') AS path,
           len(string_split(replace(label, ':', ''), '!!')) AS depth
    FROM acs_dictionary
    WHERE survey = 'acs5' AND year = 2019 AND starts_with(name, 'B05001_')
),
lc AS (
    SELECT c.geoid, c.estimate, l.path, l.depth FROM cells c JOIN labels l ON c.variable = l.variable
), roots AS (
    SELECT geoid, estimate AS root FROM lc WHERE array_to_string(path, '!!') = 'Estimate!!Total'
)
SELECT lc.geoid, lc.path[-1] AS citizenship, CASE WHEN r.root <> 0 THEN lc.estimate / r.root * 100 END AS pct
FROM lc LEFT JOIN roots r ON lc.geoid = r.geoid
WHERE lc.depth = 3
