-- Top- and bottom-coded medians per survey, year, level and variable.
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
        WHERE regexp_full_match(variable, 'S2001_C01_002|S2001_C01_012|S1901_C01_012|B19013[A-I]?_001')
    ) WHERE rn = 1
)
SELECT survey, year, geo_level, variable, count(*) AS cells,
       count(*) FILTER (WHERE estimate = 2499) AS bottom_coded,
       count(*) FILTER (WHERE estimate = 250001) AS top_coded,
       count(*) FILTER (WHERE estimate IS NULL) AS null_cells
FROM cells GROUP BY ALL
