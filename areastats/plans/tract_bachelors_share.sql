-- Bachelor's-or-higher counts and percent per tract.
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
    SELECT c.geoid, c.estimate, l.depth, l.path[4] AS level
    FROM cells c JOIN labels l ON c.variable = l.variable
), counts AS (
    SELECT geoid,
           CASE WHEN count(*) FILTER (WHERE depth = 4 AND level IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) = count(estimate) FILTER (WHERE depth = 4 AND level IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) AND count(*) FILTER (WHERE depth = 4 AND level IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) > 0 THEN sum(estimate) FILTER (WHERE depth = 4 AND level IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) END AS bac,
           CASE WHEN count(*) FILTER (WHERE depth = 4 AND level NOT IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) = count(estimate) FILTER (WHERE depth = 4 AND level NOT IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) AND count(*) FILTER (WHERE depth = 4 AND level NOT IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) > 0 THEN sum(estimate) FILTER (WHERE depth = 4 AND level NOT IN ('Bachelor''s degree', 'Master''s degree', 'Professional school degree', 'Doctorate degree')) END AS less,
           max(estimate) FILTER (WHERE depth = 2) AS tot
    FROM lc WHERE depth IN (2, 4) GROUP BY geoid
)
SELECT geoid, bac, less, tot, CASE WHEN tot <> 0 THEN bac / tot * 100 END AS perc_bac FROM counts
