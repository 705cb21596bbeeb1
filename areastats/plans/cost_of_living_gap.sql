-- Median household income by race less the cost-of-living threshold, in dollars of 2019.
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
        WHERE survey = 'acs5' AND geo_level = 'county' AND table_id IN ('B19013', 'B19013A', 'B19013B', 'B19013C', 'B19013D', 'B19013E', 'B19013F', 'B19013G', 'B19013H', 'B19013I') AND variable IN ('B19013_001', 'B19013A_001', 'B19013B_001', 'B19013C_001', 'B19013D_001', 'B19013E_001', 'B19013F_001', 'B19013G_001', 'B19013H_001', 'B19013I_001')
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
), hardship AS (
    SELECT DISTINCT lpad(CAST(geo_id2 AS VARCHAR), 5, '0') AS geoid, year, state, county, household,
           poverty_household, alice_household, above_alice_household,
           CAST(alice_threshold_hh_under_65 AS DOUBLE) AS threshold_under_65,
           CAST(alice_threshold_hh_65_and_over AS DOUBLE) AS threshold_65_plus
    FROM alice_households
), gaps AS (
    SELECT i.geoid, i.year, i.race,
           CASE WHEN i.estimate NOT IN (2499, 250001) THEN i.estimate END * b.index_value / p.index_value AS income,
           h.threshold_under_65 * b.index_value / p.index_value AS threshold
    FROM inc i JOIN hardship h ON i.geoid = h.geoid AND i.year = h.year
    LEFT JOIN price_index p ON p.year = i.year LEFT JOIN price_index b ON b.year = 2019
)
SELECT *, income - threshold AS gap,
       income - threshold - lag(income - threshold) OVER (PARTITION BY geoid, race ORDER BY year) AS gap_change
FROM gaps
