-- Bachelor's-or-higher share per tract with margins of error.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level = 'tract' AND table_id = 'B15002'
    ) WHERE rn = 1
),
labels AS (
    SELECT year, name AS variable, label, concept,
           string_split(replace(label, ':', ''), '!!') AS path,
           len(string_split(replace(label, ':', ''), '!!')) AS depth
    FROM acs_dictionary
    WHERE survey = 'acs5' AND year = 2019 AND starts_with(name, 'B15002_')
),
lc AS (
    SELECT c.geoid, c.estimate, c.moe, l.depth, l.path[4] AS level,
           l.depth = 4 AND l.path[4] IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree') AS is_bac
    FROM cells c JOIN labels l ON c.variable = l.variable
), counts AS (
    SELECT geoid,
           CASE WHEN count(*) FILTER (WHERE is_bac) = count(estimate) FILTER (WHERE is_bac) AND count(*) FILTER (WHERE is_bac) > 0 THEN sum(estimate) FILTER (WHERE is_bac) END AS bac,
           CASE WHEN count(*) FILTER (WHERE is_bac) = count(moe) FILTER (WHERE is_bac) AND count(*) FILTER (WHERE is_bac) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (is_bac) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (is_bac) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (is_bac) AND coalesce(estimate = 0, false)), 0)) END AS bac_moe,
           max(estimate) FILTER (WHERE depth = 2) AS tot,
           max(moe) FILTER (WHERE depth = 2) AS tot_moe
    FROM lc WHERE depth IN (2, 4) GROUP BY geoid
)
SELECT geoid, bac, bac_moe, tot, tot_moe, CASE WHEN tot <> 0 THEN bac / tot * 100 END AS perc_bac,
       CASE WHEN tot <> 0 THEN sqrt(CASE WHEN bac_moe * bac_moe - (bac / tot) * (bac / tot) * tot_moe * tot_moe < 0 THEN bac_moe * bac_moe + (bac / tot) * (bac / tot) * tot_moe * tot_moe ELSE bac_moe * bac_moe - (bac / tot) * (bac / tot) * tot_moe * tot_moe END) / tot END * 100 AS perc_bac_moe
FROM counts
