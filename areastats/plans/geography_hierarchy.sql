-- Parent county and state of every tract and county.
SELECT a.geoid, a.geo_level, a.state_code || a.county_code AS county_geoid, a.state_code AS state_geoid,
       c.name AS county_name, s.name AS state_name,
       coalesce(starts_with(a.geoid, a.state_code || a.county_code)
                AND length(a.geoid) = CASE WHEN a.geo_level = 'tract' THEN 11 ELSE 5 END, false) AS prefix_ok
FROM geo_areas a
LEFT JOIN geo_areas c ON c.geoid = a.state_code || a.county_code
LEFT JOIN geo_areas s ON s.geoid = a.state_code
WHERE a.geo_level IN ('tract', 'county')
