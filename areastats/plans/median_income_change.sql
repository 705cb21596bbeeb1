-- Change in county median household income between the 2010 and 2019
-- five-year estimates (nominal dollars), its margin and significance.
-- 2499 and 250001 are codes for open-ended medians.
WITH cells AS (
    SELECT year, geoid, estimate, moe
    FROM (
        SELECT year, geoid,
               CASE WHEN estimate >= -100000000 AND estimate NOT IN (2499, 250001) THEN estimate END AS estimate,
               CASE WHEN moe >= -100000000 THEN moe END AS moe,
               row_number() OVER (PARTITION BY survey, year, geoid, variable
                                  ORDER BY fetched_at DESC) AS rn
        FROM acs_estimates
        WHERE survey = 'acs5' AND year IN (2010, 2019) AND variable = 'B19013_001' AND geo_level = 'county'
    ) WHERE rn = 1
),
pairs AS (
    SELECT geoid, max(estimate) FILTER (WHERE year = 2010) AS a, max(estimate) FILTER (WHERE year = 2019) AS b,
           max(moe) FILTER (WHERE year = 2010) AS moe_a, max(moe) FILTER (WHERE year = 2019) AS moe_b,
           count(*) FILTER (WHERE year = 2010) AS na, count(*) FILTER (WHERE year = 2019) AS nb
    FROM cells GROUP BY geoid
), z AS (
    SELECT *,
           CASE WHEN sqrt((moe_a / 1.645) * (moe_a / 1.645) + (moe_b / 1.645) * (moe_b / 1.645)) <> 0
                THEN (b - a) / sqrt((moe_a / 1.645) * (moe_a / 1.645) + (moe_b / 1.645) * (moe_b / 1.645)) END AS z
    FROM pairs WHERE na > 0 AND nb > 0
)
SELECT geoid, a AS income_a, b AS income_b, b - a AS change, sqrt(moe_a * moe_a + moe_b * moe_b) AS change_moe,
       CASE WHEN a <> 0 THEN (b - a) / a * 100 END AS pct_change, z, abs(z) > 1.645 AS significant
FROM z
