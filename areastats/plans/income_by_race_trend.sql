-- County median household income by householder race, 2010-2019.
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
        WHERE survey = 'acs5' AND year BETWEEN 2010 AND 2019 AND geo_level = 'county' AND table_id IN ('B19013', 'B19013A', 'B19013B', 'B19013C', 'B19013D', 'B19013E', 'B19013F', 'B19013G', 'B19013H', 'B19013I') AND variable IN ('B19013_001', 'B19013A_001', 'B19013B_001', 'B19013C_001', 'B19013D_001', 'B19013E_001', 'B19013F_001', 'B19013G_001', 'B19013H_001', 'B19013I_001')
    ) WHERE rn = 1
),
labels AS (
    SELECT name AS variable, concept FROM acs_dictionary WHERE survey = 'acs5' AND year = 2019
), inc AS (
    SELECT c.geoid, c.year, CASE WHEN regexp_matches(l.concept, '^[^(]*\([^(]*\(')
                THEN trim(replace(replace(replace(
                    list_aggregate(list_transform(string_split(lower(regexp_extract(l.concept, '^[^(]*\([^(]*\((.*)$', 1)), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), 'string_agg', ' '),
                    ')', ''), 'Householder', ''), 'Alone', ''))
                ELSE 'Overall' END AS race, c.estimate, c.moe
    FROM cells c JOIN labels l ON c.variable = l.variable
)
SELECT geoid, year, race, estimate, moe FROM inc
