-- County counts summed to each state with the MOE of the sum.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level = 'county' AND variable IN ('B01001_001', 'B25070_001', 'B19051_001')
    ) WHERE rn = 1
),
sums AS (
    SELECT substr(geoid, 1, 2) AS state_code, variable, count(*) AS n_counties,
           CASE WHEN count(*) FILTER (WHERE TRUE) = count(estimate) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sum(estimate) FILTER (WHERE TRUE) END AS estimate, CASE WHEN count(*) FILTER (WHERE TRUE) = count(moe) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (TRUE) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (TRUE) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (TRUE) AND coalesce(estimate = 0, false)), 0)) END AS moe
    FROM cells GROUP BY 1, 2
)
SELECT s.state_code, g.name AS state_name, s.variable, s.n_counties, s.estimate, s.moe
FROM sums s LEFT JOIN geo_areas g ON g.geoid = s.state_code
