-- County population change 2015 to 2019 with its margin.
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
        WHERE survey = 'acs5' AND year IN (2015, 2019) AND variable = 'B01001_001' AND geo_level = 'county'
    ) WHERE rn = 1
),
pairs AS (
    SELECT geoid, max(estimate) FILTER (WHERE year = 2015) AS pop_a, max(estimate) FILTER (WHERE year = 2019) AS pop_b,
           max(moe) FILTER (WHERE year = 2015) AS moe_a, max(moe) FILTER (WHERE year = 2019) AS moe_b,
           count(*) FILTER (WHERE year = 2015) AS na, count(*) FILTER (WHERE year = 2019) AS nb
    FROM cells GROUP BY geoid
)
SELECT geoid, pop_a, pop_b, pop_b - pop_a AS change, sqrt(moe_a * moe_a + moe_b * moe_b) AS change_moe,
       CASE WHEN pop_a <> 0 THEN (pop_b - pop_a) / pop_a * 100 END AS pct_change,
       abs(pop_b - pop_a) > sqrt(moe_a * moe_a + moe_b * moe_b) AS significant
FROM pairs WHERE na > 0 AND nb > 0
