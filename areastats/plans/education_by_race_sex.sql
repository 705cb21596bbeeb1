-- Attainment percents by race and sex with race and sex margins, per county.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level = 'county' AND table_id IN ('C15002A', 'C15002B', 'C15002C', 'C15002D', 'C15002E', 'C15002F', 'C15002G', 'C15002H', 'C15002I')
    ) WHERE rn = 1
),
labels AS (
    SELECT year, name AS variable, label, concept,
           string_split(replace(label, ':', ''), '!!') AS path,
           len(string_split(replace(label, ':', ''), '!!')) AS depth
    FROM acs_dictionary
    WHERE survey = 'acs5' AND year = 2019
),
t AS (
    SELECT c.geoid, list_filter(regexp_extract_all(l.concept, '\(([^()]*)\)', 1), lambda g: NOT contains(g, 'DOLLARS'))[-1] AS race, l.path[3] AS sex,
           CASE WHEN l.path[4] = 'High school graduate (includes equivalency)' THEN 'High school graduate'
                ELSE l.path[4] END AS degree,
           l.depth, c.estimate
    FROM cells c JOIN labels l ON c.variable = l.variable
), num AS (
    SELECT geoid, race, sex, degree, coalesce(sum(estimate), 0) AS n FROM t WHERE depth = 4 GROUP BY geoid, race, sex, degree
    UNION ALL
    SELECT geoid, race, 'All', degree, CASE WHEN count(*) = count(estimate) THEN sum(estimate) END FROM t WHERE depth = 4 GROUP BY geoid, race, degree
    UNION ALL
    SELECT geoid, 'All', sex, degree, coalesce(sum(estimate), 0) FROM t WHERE depth = 4 GROUP BY geoid, sex, degree
    UNION ALL
    SELECT geoid, 'All', 'All', degree, coalesce(sum(estimate), 0) FROM t WHERE depth = 4 GROUP BY geoid, degree
), degrees AS (
    SELECT unnest(['Less than high school diploma', 'High school graduate',
                   'Some college or associate''s degree', 'Bachelor''s degree or higher']) AS degree
), groups AS (
    SELECT g.*, d.degree FROM (SELECT DISTINCT geoid, race, sex FROM num) g CROSS JOIN degrees d
), den AS (
    SELECT geoid, race, sex, CASE WHEN count(*) FILTER (WHERE TRUE) = count(estimate) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sum(estimate) FILTER (WHERE TRUE) END AS d FROM t WHERE depth = 3 GROUP BY geoid, race, sex
    UNION ALL
    SELECT geoid, race, 'All', CASE WHEN count(*) FILTER (WHERE TRUE) = count(estimate) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sum(estimate) FILTER (WHERE TRUE) END FROM t WHERE depth = 2 GROUP BY geoid, race
    UNION ALL
    SELECT geoid, 'All', sex, CASE WHEN count(*) FILTER (WHERE TRUE) = count(estimate) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sum(estimate) FILTER (WHERE TRUE) END FROM t WHERE depth = 3 GROUP BY geoid, sex
    UNION ALL
    SELECT geoid, 'All', 'All', CASE WHEN count(*) FILTER (WHERE TRUE) = count(estimate) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sum(estimate) FILTER (WHERE TRUE) END FROM t WHERE depth = 2 GROUP BY geoid
)
SELECT g.geoid, g.race, g.sex, g.degree, CASE WHEN den.d <> 0 THEN num.n / den.d * 100 END AS percent
FROM groups g LEFT JOIN num USING (geoid, race, sex, degree)
LEFT JOIN den ON g.geoid = den.geoid AND g.race = den.race AND g.sex = den.sex
