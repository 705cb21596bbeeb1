-- Life expectancy overall and by race for counties, states and the nation.
WITH county_rows AS (
    SELECT fips, state, coalesce(county, 'total') AS county,
           life_expectancy AS total, life_expectancy_aian AS aian, life_expectancy_asian AS asian,
           life_expectancy_black AS black, life_expectancy_hispanic AS hispanic,
           life_expectancy_white AS white
    FROM county_health_raw
    UNION ALL
    SELECT fips5, 'United States', 'total',
           TRY_CAST(life_expectancy_raw_value AS DOUBLE), TRY_CAST(life_expectancy_aian AS DOUBLE),
           TRY_CAST(life_expectancy_asian_pacific_islander AS DOUBLE),
           TRY_CAST(life_expectancy_black AS DOUBLE), TRY_CAST(life_expectancy_hispanic AS DOUBLE),
           TRY_CAST(life_expectancy_white AS DOUBLE)
    FROM national_health_raw WHERE name = 'United States'
), life_long AS (
    SELECT fips, CASE WHEN fips = '00000' THEN 'us' WHEN fips LIKE '%000' THEN 'state' ELSE 'county' END AS geo_level,
           state, county, demographic, number
    FROM county_rows
    UNPIVOT INCLUDE NULLS (number FOR demographic IN (total, aian, asian, black, hispanic, white))
)
SELECT fips, geo_level, state, county, demographic, number FROM life_long
