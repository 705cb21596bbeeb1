-- County Gini index with a column per year.
WITH cells AS (
    SELECT survey, year, geo_level, geoid, name, table_id, variable, estimate, moe, fetched_at
    FROM (
        SELECT survey, year, geo_level, geoid, name, table_id, variable,
               CASE WHEN estimate >= -100000000 THEN estimate END AS estimate,
               CASE WHEN moe >= -100000000 THEN moe END AS moe,
               fetched_at,
               row_number() OVER (PARTITION BY survey, year, geoid, variable
                                  ORDER BY fetched_at DESC) AS rn
        FROM acs_estimates
        WHERE survey = 'acs5' AND year BETWEEN 2010 AND 2019 AND variable = 'B19083_001' AND geo_level = 'county'
    ) WHERE rn = 1
)
SELECT geoid,
       max(estimate) FILTER (WHERE year = 2010) AS g2010,
       max(estimate) FILTER (WHERE year = 2011) AS g2011,
       max(estimate) FILTER (WHERE year = 2012) AS g2012,
       max(estimate) FILTER (WHERE year = 2013) AS g2013,
       max(estimate) FILTER (WHERE year = 2014) AS g2014,
       max(estimate) FILTER (WHERE year = 2015) AS g2015,
       max(estimate) FILTER (WHERE year = 2016) AS g2016,
       max(estimate) FILTER (WHERE year = 2017) AS g2017,
       max(estimate) FILTER (WHERE year = 2018) AS g2018,
       max(estimate) FILTER (WHERE year = 2019) AS g2019
FROM cells GROUP BY geoid
