-- County, state and national rows of the index inputs, five-digit codes.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level IN ('county', 'state', 'us') AND variable IN ('S2001_C01_002', 'S1501_C02_013', 'S1501_C02_014', 'S1501_C02_015')
    ) WHERE rn = 1
)
SELECT CASE WHEN geo_level = 'state' THEN geoid || '000' WHEN geo_level = 'us' THEN '00000' ELSE geoid END AS fips, geo_level, name, variable, estimate, moe FROM cells
