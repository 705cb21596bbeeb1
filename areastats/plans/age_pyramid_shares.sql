-- Population by sex and age band as a percent of the published total.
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
        WHERE survey = 'acs5' AND year = 2019 AND table_id = 'B01001'
    ) WHERE rn = 1
),
labels AS (
    SELECT year, name AS variable, label, concept,
           string_split(replace(label, ':', ''), '!!') AS path,
           len(string_split(replace(label, ':', ''), '!!')) AS depth
    FROM acs_dictionary
    WHERE survey = 'acs5' AND year = 2019 AND starts_with(name, 'B01001_')
),
lc AS (
    SELECT c.geoid, l.path[3] AS sex, l.path[4] AS age, c.estimate
    FROM cells c JOIN labels l ON c.variable = l.variable
    WHERE l.depth = 4 AND l.path[3] IN ('Male', 'Female')
), roots AS (
    SELECT c.geoid, c.estimate AS total FROM cells c JOIN labels l ON c.variable = l.variable
    WHERE l.depth = 2
), bounded AS (
    SELECT geoid, sex, estimate, CASE WHEN regexp_full_match(age, 'Under (\d+) years') THEN 0
                WHEN regexp_full_match(age, '(\d+) (to|and) (\d+) years') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years and over') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER) END AS s,
           CASE WHEN regexp_full_match(age, 'Under (\d+) years') THEN TRY_CAST(regexp_extract(age, '(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) (to|and) (\d+) years') THEN TRY_CAST(regexp_extract(age, '(\d+) years$', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years and over') THEN 500 END AS e FROM lc
), banded AS (
    SELECT geoid, sex, CASE WHEN e < 6 THEN 'Under 5 years' WHEN s >= 5 AND e <= 9 THEN '5 to 9 years' WHEN s >= 10 AND e <= 14 THEN '10 to 14 years' WHEN s >= 15 AND e <= 19 THEN '15 to 19 years' WHEN s >= 20 AND e <= 24 THEN '20 to 24 years' WHEN s >= 25 AND e <= 34 THEN '25 to 34 years' WHEN s >= 35 AND e <= 44 THEN '35 to 44 years' WHEN s >= 45 AND e <= 54 THEN '45 to 54 years' WHEN s >= 55 AND e <= 59 THEN '55 to 59 years' WHEN s >= 60 AND e <= 64 THEN '60 to 64 years' WHEN s >= 65 AND e <= 74 THEN '65 to 74 years' WHEN s >= 75 AND e <= 84 THEN '75 to 84 years' WHEN s >= 85 THEN '85 years and over' END AS age_group, estimate FROM bounded
), bands AS (
    SELECT geoid, sex, age_group, CASE WHEN count(*) FILTER (WHERE TRUE) = count(estimate) FILTER (WHERE TRUE) AND count(*) FILTER (WHERE TRUE) > 0 THEN sum(estimate) FILTER (WHERE TRUE) END AS estimate
    FROM banded WHERE age_group IS NOT NULL GROUP BY geoid, sex, age_group
)
SELECT b.geoid, b.sex, b.age_group, b.estimate, CASE WHEN r.total <> 0 THEN b.estimate / r.total * 100 END AS pct
FROM bands b LEFT JOIN roots r ON b.geoid = r.geoid
