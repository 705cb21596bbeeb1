-- Households per hardship class with percents, per county and year.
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
)
SELECT geoid, year, household, level, number,
       CASE WHEN CAST(household AS DOUBLE) <> 0 THEN CAST(number AS DOUBLE) / CAST(household AS DOUBLE) * 100 END AS pct
FROM long
