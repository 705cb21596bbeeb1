-- Cleaned tract life table with full-width codes.
SELECT lpad(CAST(tract_id AS VARCHAR), 11, '0') AS geoid,
       lpad(CAST(state2kx AS VARCHAR), 2, '0') AS state_fips,
       lpad(CAST(cnty2kx AS VARCHAR), 3, '0') AS county_fips,
       lpad(CAST(tract2kx AS VARCHAR), 6, '0') AS tract_fips,
       lpad(CAST(state2kx AS VARCHAR), 2, '0') || lpad(CAST(cnty2kx AS VARCHAR), 3, '0') AS fips,
       e0 AS life_expectancy, se_e0 AS se
FROM tract_life_raw
