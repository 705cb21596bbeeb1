-- Published county Gini index, 2010-2019.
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
        WHERE survey = 'acs5' AND year BETWEEN 2010 AND 2019 AND variable = 'B19083_001' AND geo_level = 'county'
    ) WHERE rn = 1
)
SELECT geoid, name, variable, estimate, moe, year FROM cells
