-- Dissimilarity of each race group and White non-Hispanic adults over a county's tracts.
WITH cells AS (
    SELECT *, CASE WHEN estimate >= -100000000 THEN estimate END AS value
    FROM acs_estimates WHERE survey = 'acs5' AND year = 2019 AND geo_level = 'tract' AND variable SIMILAR TO 'C15002[B-I]_001'
    QUALIFY row_number() OVER (PARTITION BY survey, year, geoid, variable ORDER BY fetched_at DESC) = 1
), adults AS (
    SELECT geoid[:5] AS county_geoid, geoid, variable[7:7] AS iteration, value FROM cells
), tracts AS (
    SELECT c.county_geoid, g.iteration, a.value AS g, h.value AS w
    FROM (SELECT DISTINCT county_geoid, geoid FROM adults) c
    CROSS JOIN (SELECT unnest(['B', 'C', 'D', 'E', 'F', 'G', 'I']) AS iteration) g
    LEFT JOIN adults a ON a.geoid = c.geoid AND a.iteration = g.iteration
    LEFT JOIN adults h ON h.geoid = c.geoid AND h.iteration = 'H'
), used AS (
    SELECT *, sum(g) OVER county AS all_g, sum(w) OVER county AS all_w
    FROM tracts WHERE g IS NOT NULL AND w IS NOT NULL
    WINDOW county AS (PARTITION BY county_geoid, iteration)
), measured AS (
    SELECT county_geoid, iteration, count(*) AS n_tracts, sum(g) AS group_total, sum(w) AS h_total,
           CASE WHEN min(all_g) > 0 AND min(all_w) > 0 THEN sum(abs(g / all_g - w / all_w)) / 2 END AS dissimilarity
    FROM used GROUP BY county_geoid, iteration
)
SELECT t.county_geoid, t.iteration, r.race, coalesce(m.n_tracts, 0) AS n_tracts, coalesce(m.group_total, 0) AS group_total,
       coalesce(m.h_total, 0) AS h_total, m.dissimilarity
FROM (SELECT DISTINCT county_geoid, iteration FROM tracts) t
LEFT JOIN measured m USING (county_geoid, iteration)
LEFT JOIN (SELECT DISTINCT name[7:7] AS iteration, regexp_extract(concept, '\(([^()]*)\)', 1) AS race FROM acs_dictionary
           WHERE survey = 'acs5' AND year = 2019 AND name SIMILAR TO 'C15002[B-I]_.*') r USING (iteration)
