-- County school enrollment of ages 3 to 24 for every year 2010-2019.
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
        WHERE survey = 'acs5' AND year BETWEEN 2010 AND 2019 AND geo_level = 'county' AND table_id = 'S1401' AND variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024', 'S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')
    ) WHERE rn = 1
),
sums AS (
    SELECT geoid, year,
           CASE WHEN count(estimate) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) = 6 AND count(*) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) = 6
                THEN sum(estimate) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) END AS num,
           CASE WHEN count(estimate) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) = 6 AND count(*) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) = 6
                THEN sum(estimate) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) END AS den,
           CASE WHEN count(*) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) = count(moe) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND count(*) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND coalesce(estimate = 0, false)), 0)) END AS num_moe,
           CASE WHEN count(*) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) = count(moe) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND count(*) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND coalesce(estimate = 0, false)), 0)) END AS den_moe
    FROM cells GROUP BY geoid, year
)
SELECT geoid, year, CASE WHEN den <> 0 THEN round_even(num / den * 100 * 10, 0) / 10 END AS school_enroll, CASE WHEN den <> 0 THEN sqrt(CASE WHEN num_moe * num_moe - (num / den) * (num / den) * den_moe * den_moe < 0 THEN num_moe * num_moe + (num / den) * (num / den) * den_moe * den_moe ELSE num_moe * num_moe - (num / den) * (num / den) * den_moe * den_moe END) / den END * 100 AS school_enroll_moe FROM sums
