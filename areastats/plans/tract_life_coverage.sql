-- Tracts with and without a life expectancy value per county.
WITH life AS (
    SELECT lpad(CAST(tract_id AS VARCHAR), 11, '0') AS geoid FROM tract_life_raw WHERE e0 IS NOT NULL
)
SELECT substr(t.geoid, 1, 5) AS county_geoid, count(*) AS n_tracts, count(l.geoid) AS n_covered,
       count(l.geoid) / count(*) AS share
FROM geo_areas t LEFT JOIN life l ON t.geoid = l.geoid
WHERE t.geo_level = 'tract'
GROUP BY 1
