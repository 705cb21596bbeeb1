-- Change in the share below the threshold between 2010 and 2018.
WITH hardship AS (
    SELECT DISTINCT lpad(CAST(geo_id2 AS VARCHAR), 5, '0') AS geoid, year, state, county, household,
           poverty_household, alice_household, above_alice_household,
           CAST(alice_threshold_hh_under_65 AS DOUBLE) AS threshold_under_65,
           CAST(alice_threshold_hh_65_and_over AS DOUBLE) AS threshold_65_plus
    FROM alice_households
), below AS (
    SELECT geoid, year, CASE WHEN CAST(household AS DOUBLE) <> 0 THEN CAST(poverty_household + alice_household AS DOUBLE) / CAST(household AS DOUBLE) * 100 END AS b
    FROM hardship
), pairs AS (
    SELECT geoid, max(b) FILTER (WHERE year = 2010) AS below_a, max(b) FILTER (WHERE year = 2018) AS below_b,
           count(*) FILTER (WHERE year = 2010) AS na, count(*) FILTER (WHERE year = 2018) AS nb
    FROM below GROUP BY geoid
)
SELECT geoid, below_a, below_b, below_b - below_a AS change FROM pairs WHERE na > 0 AND nb > 0
