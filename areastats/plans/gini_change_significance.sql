-- Significance of the change in county Gini index, 2010 to 2019.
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
        WHERE survey = 'acs5' AND year IN (2010, 2019) AND variable = 'B19083_001' AND geo_level = 'county'
    ) WHERE rn = 1
),
pairs AS (
    SELECT geoid, max(estimate) FILTER (WHERE year = 2010) AS a, max(estimate) FILTER (WHERE year = 2019) AS b,
           max(moe) FILTER (WHERE year = 2010) AS moe_a, max(moe) FILTER (WHERE year = 2019) AS moe_b,
           count(*) FILTER (WHERE year = 2010) AS na, count(*) FILTER (WHERE year = 2019) AS nb
    FROM cells GROUP BY geoid
), z AS (
    SELECT *, CASE WHEN sqrt((moe_a / 1.645) * (moe_a / 1.645) + (moe_b / 1.645) * (moe_b / 1.645)) <> 0 THEN (b - a) / sqrt((moe_a / 1.645) * (moe_a / 1.645) + (moe_b / 1.645) * (moe_b / 1.645)) END AS z FROM pairs WHERE na > 0 AND nb > 0
)
SELECT geoid, a AS gini_a, b AS gini_b, b - a AS change, z, abs(z) > 1.645 AS significant FROM z
