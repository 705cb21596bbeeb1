-- Percent of households per hardship class per county, one column per year.
WITH hardship AS (
    SELECT DISTINCT lpad(CAST(geo_id2 AS VARCHAR), 5, '0') AS geoid, year, state, county, household,
           poverty_household, alice_household, above_alice_household,
           CAST(alice_threshold_hh_under_65 AS DOUBLE) AS threshold_under_65,
           CAST(alice_threshold_hh_65_and_over AS DOUBLE) AS threshold_65_plus
    FROM alice_households
), long AS (
    SELECT geoid, year, household, 'poverty_household' AS level, poverty_household AS number FROM hardship
    UNION ALL SELECT geoid, year, household, 'alice_household', alice_household FROM hardship
    UNION ALL SELECT geoid, year, household, 'above_alice_household', above_alice_household FROM hardship
), pcts AS (
    SELECT geoid, year, level, CASE WHEN CAST(household AS DOUBLE) <> 0 THEN CAST(number AS DOUBLE) / CAST(household AS DOUBLE) * 100 END AS pct FROM long
)
SELECT geoid, level,
       max(pct) FILTER (WHERE year = 2010) AS y2010,
       max(pct) FILTER (WHERE year = 2012) AS y2012,
       max(pct) FILTER (WHERE year = 2014) AS y2014,
       max(pct) FILTER (WHERE year = 2016) AS y2016,
       max(pct) FILTER (WHERE year = 2017) AS y2017,
       max(pct) FILTER (WHERE year = 2018) AS y2018
FROM pcts GROUP BY geoid, level
