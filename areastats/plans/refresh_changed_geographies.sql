-- Geographies and tables fetched after 2021-03-01.
SELECT survey, year, geoid, table_id, count(DISTINCT variable) AS changed_keys, max(fetched_at) AS last_fetch
FROM acs_estimates WHERE fetched_at > TIMESTAMPTZ '2021-03-01 00:00:00+00'
GROUP BY ALL
