-- Tract counts summed to their county beside the published county value.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level IN ('tract', 'county') AND table_id IN ('B25070', 'B19051', 'B15002')
    ) WHERE rn = 1
),
sums AS (
    SELECT substr(geoid, 1, 5) AS county_geoid, variable, count(*) AS n_tracts,
           CASE WHEN count(*) FILTER (WHERE TRUE) = count(estimate) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sum(estimate) FILTER (WHERE TRUE) END AS tract_sum, CASE WHEN count(*) FILTER (WHERE TRUE) = count(moe) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (TRUE) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (TRUE) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (TRUE) AND coalesce(estimate = 0, false)), 0)) END AS tract_moe
    FROM cells WHERE geo_level = 'tract' GROUP BY 1, 2
)
SELECT s.county_geoid, s.variable, s.n_tracts, s.tract_sum, s.tract_moe,
       p.estimate AS published, p.moe AS published_moe, s.tract_sum - p.estimate AS difference
FROM sums s LEFT JOIN cells p ON p.geo_level = 'county' AND p.geoid = s.county_geoid AND p.variable = s.variable
