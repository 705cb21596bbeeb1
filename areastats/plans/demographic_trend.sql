-- Profile percents per county, one column per year 2010-2019.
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
        WHERE survey = 'acs5' AND year BETWEEN 2010 AND 2019 AND geo_level = 'county' AND table_id = 'DP05'
    ) WHERE rn = 1
),
parts AS (
    SELECT year, name AS variable, string_split(label, '!!') AS p
    FROM acs_dictionary WHERE survey = 'acs5' AND starts_with(name, 'DP05_')
), split AS (
    SELECT year, variable, p[1] AS stat, p[2] AS category, p[3] AS grp, p[4] AS level,
           p[5] AS restriction, p[6] AS etc
    FROM parts
), mapped AS (
    SELECT year, variable, stat, category, CASE
               WHEN category = 'SEX AND AGE' AND grp = 'Total population' AND level IS NOT NULL THEN level
               WHEN category = 'SEX AND AGE' THEN grp
               WHEN category = 'RACE' AND grp = 'Total population' AND level = 'One race'
                    AND restriction IS NOT NULL AND etc IS NULL THEN restriction
               WHEN category = 'RACE' AND grp = 'One race' AND level IS NOT NULL AND restriction IS NULL THEN level
               WHEN category = 'RACE' AND grp = 'Total population' AND level = 'Two or more races'
                    AND restriction IS NULL THEN level
               WHEN category = 'RACE' AND grp = 'Two or more races' AND level IS NULL THEN grp
               WHEN category = 'HISPANIC OR LATINO AND RACE' AND grp = 'Total population'
                    AND level IS NOT NULL AND restriction IS NULL THEN level
               WHEN category = 'HISPANIC OR LATINO AND RACE' AND grp IS NOT NULL AND level IS NULL THEN grp
           END AS final_level FROM split
), levels AS (
    SELECT year, variable, category, final_level FROM mapped
    WHERE stat IN ('Percent', 'Percent Estimate') AND final_level IS NOT NULL
      AND final_level NOT IN ('Under 18 years', '16 years and over', '18 years and over',
                              '21 years and over', '62 years and over', '65 years and over')
      AND variable NOT IN ('DP05_0023P', 'DP05_0024P', 'DP05_0026P', 'DP05_0027P')
)
SELECT c.geoid, l.category, l.final_level,
       max(c.estimate) FILTER (WHERE c.year = 2010) AS y2010,
       max(c.estimate) FILTER (WHERE c.year = 2011) AS y2011,
       max(c.estimate) FILTER (WHERE c.year = 2012) AS y2012,
       max(c.estimate) FILTER (WHERE c.year = 2013) AS y2013,
       max(c.estimate) FILTER (WHERE c.year = 2014) AS y2014,
       max(c.estimate) FILTER (WHERE c.year = 2015) AS y2015,
       max(c.estimate) FILTER (WHERE c.year = 2016) AS y2016,
       max(c.estimate) FILTER (WHERE c.year = 2017) AS y2017,
       max(c.estimate) FILTER (WHERE c.year = 2018) AS y2018,
       max(c.estimate) FILTER (WHERE c.year = 2019) AS y2019
FROM cells c JOIN levels l ON c.year = l.year AND c.variable = l.variable
WHERE c.estimate IS NOT NULL
GROUP BY c.geoid, l.category, l.final_level
