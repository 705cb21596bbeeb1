-- Tract life expectancy beside its county's value.
WITH t AS (
    SELECT lpad(CAST(tract_id AS VARCHAR), 11, '0') AS geoid, e0 AS life_expectancy FROM tract_life_raw
)
SELECT t.geoid, substr(t.geoid, 1, 5) AS county_geoid, t.life_expectancy,
       c.life_expectancy AS county_life, t.life_expectancy - c.life_expectancy AS difference
FROM t LEFT JOIN county_health_raw c ON c.fips = substr(t.geoid, 1, 5)
