-- Cleaned hardship table, one row per county and year.
WITH hardship AS (
    SELECT DISTINCT lpad(CAST(geo_id2 AS VARCHAR), 5, '0') AS geoid, year, state, county, household,
           poverty_household, alice_household, above_alice_household,
           CAST(alice_threshold_hh_under_65 AS DOUBLE) AS threshold_under_65,
           CAST(alice_threshold_hh_65_and_over AS DOUBLE) AS threshold_65_plus
    FROM alice_households
)
SELECT * FROM hardship
