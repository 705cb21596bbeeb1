-- Raw rows, repeats, revisions and suppressed cells per table.
WITH fetch_rows AS (
    SELECT survey, year, table_id, geoid, variable, fetched_at, count(*) AS copies,
           max(estimate) AS estimate, max(moe) AS moe
    FROM acs_estimates GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY survey, year, geoid, variable ORDER BY fetched_at DESC) AS rn,
           count(*) OVER (PARTITION BY survey, year, geoid, variable) AS fetches,
           sum(copies) OVER (PARTITION BY survey, year, geoid, variable) AS raw
    FROM fetch_rows
)
SELECT survey, year, table_id, CAST(sum(raw) AS BIGINT) AS raw_rows, count(*) AS keys,
       CAST(sum(raw) - sum(fetches) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE fetches > 1) AS revised_keys,
       count(*) FILTER (WHERE estimate IS NULL OR estimate < -100000000) AS null_estimates,
       count(*) FILTER (WHERE estimate < -100000000) AS coded_estimates,
       count(*) FILTER (WHERE moe IS NULL OR moe < -100000000) AS null_moes
FROM ranked WHERE rn = 1 GROUP BY ALL
