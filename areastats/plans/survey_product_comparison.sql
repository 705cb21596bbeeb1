-- One-year against five-year county median household income.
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
        WHERE survey IN ('acs1', 'acs5') AND variable = 'B19013_001' AND geo_level = 'county'
    ) WHERE rn = 1
),
pairs AS (
    SELECT geoid, year,
           max(estimate) FILTER (WHERE survey = 'acs1') AS b, max(moe) FILTER (WHERE survey = 'acs1') AS moe_b,
           max(estimate) FILTER (WHERE survey = 'acs5') AS a, max(moe) FILTER (WHERE survey = 'acs5') AS moe_a,
           count(*) FILTER (WHERE survey = 'acs1') AS n1, count(*) FILTER (WHERE survey = 'acs5') AS n5
    FROM cells GROUP BY geoid, year
), z AS (
    SELECT *, CASE WHEN sqrt((moe_a / 1.645) * (moe_a / 1.645) + (moe_b / 1.645) * (moe_b / 1.645)) <> 0 THEN (b - a) / sqrt((moe_a / 1.645) * (moe_a / 1.645) + (moe_b / 1.645) * (moe_b / 1.645)) END AS z FROM pairs WHERE n1 > 0 AND n5 > 0
)
SELECT geoid, year, b AS acs1, moe_b AS acs1_moe, a AS acs5, moe_a AS acs5_moe, b - a AS difference,
       z, abs(z) > 1.645 AS significant
FROM z
