-- Every current cell with its own year's label, path and depth.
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
        WHERE TRUE
    ) WHERE rn = 1
)
SELECT c.survey, c.year, c.geoid, c.variable, c.estimate, c.moe, d.label,
       string_split(replace(d.label, ':', ''), '!!') AS path,
       len(string_split(replace(d.label, ':', ''), '!!')) AS depth
FROM cells c LEFT JOIN acs_dictionary d
  ON c.survey = d.survey AND c.year = d.year AND c.variable = d.name
