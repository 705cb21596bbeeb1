-- Distinct fetches and geographies per survey, year and the first rule that a row breaks.
WITH reasons AS (
    SELECT e.*, CASE
        WHEN NOT EXISTS (FROM acs_dictionary d WHERE d.survey = e.survey AND d.year = e.year AND d.name = e.variable) THEN 'unknown_variable'
        WHEN NOT EXISTS (FROM geo_areas g WHERE g.geoid = e.geoid) THEN 'unknown_area'
        WHEN NOT EXISTS (FROM geo_areas g WHERE g.geoid = e.geoid AND g.geo_level = e.geo_level) THEN 'wrong_level'
        WHEN isnan(estimate) OR isinf(estimate) OR estimate >= -100000000 AND estimate < 0
             OR variable = 'B19083_001' AND estimate > 1
             OR variable[:9] IN ('S1401_C02', 'S1501_C02') AND estimate > 100 THEN 'bad_estimate'
        WHEN isnan(moe) OR isinf(moe) OR moe >= -100000000 AND moe < 0 THEN 'bad_moe'
        ELSE 'accepted' END AS reason
    FROM (SELECT DISTINCT * FROM acs_estimates) e
)
SELECT survey, year, reason, count(*) AS rows, count(DISTINCT geoid) AS areas
FROM reasons GROUP BY survey, year, reason
