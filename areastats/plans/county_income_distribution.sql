-- Households per income bracket per county and year: published percent and
-- margin, the household total, and the derived bracket count with its margin.
WITH cells AS (
    SELECT year, geoid, variable, estimate, moe
    FROM (
        SELECT year, geoid, variable,
               CASE WHEN estimate >= -100000000 THEN estimate END AS estimate,
               CASE WHEN moe >= -100000000 THEN moe END AS moe,
               row_number() OVER (PARTITION BY survey, year, geoid, variable
                                  ORDER BY fetched_at DESC) AS rn
        FROM acs_estimates
        WHERE survey = 'acs5' AND geo_level = 'county'
          AND table_id = 'S1901'
    ) WHERE rn = 1
),
labels AS (
    SELECT year, name AS variable,
           string_split(replace(label, ':', ''), '!!') AS path,
           len(string_split(replace(label, ':', ''), '!!')) AS depth
    FROM acs_dictionary
    WHERE survey = 'acs5'
),
lc AS (
    SELECT c.*, l.path, l.depth
    FROM cells c JOIN labels l ON c.year = l.year AND c.variable = l.variable
    WHERE l.path[2] = 'Households' AND l.path[3] = 'Total' AND l.depth IN (3, 4)
),
totals AS (
    SELECT year, geoid, max(estimate) AS households_total, max(moe) AS total_moe FROM lc WHERE depth = 3 GROUP BY year, geoid
)
SELECT lc.geoid, lc.year, lc.variable, lc.path[-1] AS bracket,
       lc.estimate AS pct, lc.moe AS pct_moe, t.households_total,
       lc.estimate / 100.0 * t.households_total AS households,
       sqrt(pow(t.households_total * lc.moe / 100.0, 2)
            + pow(lc.estimate / 100.0 * t.total_moe, 2)) AS households_moe
FROM lc LEFT JOIN totals t ON lc.year = t.year AND lc.geoid = t.geoid
WHERE lc.depth = 4
