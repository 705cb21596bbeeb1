-- Standard error and coefficient of variation of every current cell.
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
        WHERE TRUE
    ) WHERE rn = 1
)
SELECT survey, year, geoid, variable, estimate, moe, moe / 1.645 AS se,
       CASE WHEN estimate <> 0 THEN (moe / 1.645) / abs(estimate) * 100 END AS cv
FROM cells
