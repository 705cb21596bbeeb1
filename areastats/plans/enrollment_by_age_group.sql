-- Enrollment rate and margin for six age groups from 3 to 24 per tract.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level = 'tract' AND table_id = 'S1401' AND variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024', 'S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')
    ) WHERE rn = 1
),
tagged AS (
    SELECT geoid, CASE WHEN variable IN ('S1401_C01_013', 'S1401_C01_014') THEN '3 to 4' WHEN variable IN ('S1401_C01_015', 'S1401_C01_016') THEN '5 to 9' WHEN variable IN ('S1401_C01_017', 'S1401_C01_018') THEN '10 to 14' WHEN variable IN ('S1401_C01_019', 'S1401_C01_020') THEN '15 to 17' WHEN variable IN ('S1401_C01_021', 'S1401_C01_022') THEN '18 and 19' WHEN variable IN ('S1401_C01_023', 'S1401_C01_024') THEN '20 to 24' END AS age_group, CASE WHEN variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023') THEN 'population' ELSE 'enrolled' END AS role, estimate, moe FROM cells
), pairs AS (
    SELECT geoid, age_group,
           max(estimate) FILTER (WHERE role = 'population') AS population,
           max(moe) FILTER (WHERE role = 'population') AS population_moe,
           max(estimate) FILTER (WHERE role = 'enrolled') AS enrolled,
           max(moe) FILTER (WHERE role = 'enrolled') AS enrolled_moe
    FROM tagged GROUP BY geoid, age_group
)
SELECT geoid, age_group, population, enrolled,
       CASE WHEN population <> 0 THEN enrolled / population * 100 END AS rate,
       CASE WHEN population <> 0 THEN sqrt(CASE WHEN enrolled_moe * enrolled_moe - (enrolled / population) * (enrolled / population) * population_moe * population_moe < 0 THEN enrolled_moe * enrolled_moe + (enrolled / population) * (enrolled / population) * population_moe * population_moe ELSE enrolled_moe * enrolled_moe - (enrolled / population) * (enrolled / population) * population_moe * population_moe END) / population END * 100 AS rate_moe
FROM pairs
