-- Rent-burden shares and renter share per county.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level = 'county' AND (table_id = 'B25070' OR variable = 'B19051_001')
    ) WHERE rn = 1
),
labels AS (
    SELECT year, name AS variable, label, concept,
           string_split(replace(label, ':', ''), '!!') AS path,
           len(string_split(replace(label, ':', ''), '!!')) AS depth
    FROM acs_dictionary
    WHERE survey = 'acs5' AND year = 2019 AND (starts_with(name, 'B25070_') OR name = 'B19051_001')
),
lc AS (
    SELECT c.geoid, c.variable, c.table_id, c.estimate, l.depth, l.path[-1] AS last
    FROM cells c JOIN labels l ON c.variable = l.variable
), binned AS (
    SELECT *, CASE WHEN regexp_full_match(last, 'Less than [0-9.]+ percent') THEN 0.0 WHEN regexp_full_match(last, '[0-9.]+ (to [0-9.]+ percent|percent or more)') THEN TRY_CAST(regexp_extract(last, '^([0-9.]+)', 1) AS DOUBLE) END AS floor FROM lc
), agg AS (
    SELECT geoid,
           max(estimate) FILTER (WHERE table_id = 'B25070' AND depth = 2) AS total_renting,
           max(estimate) FILTER (WHERE table_id = 'B25070' AND last = 'Not computed') AS not_computed,
           CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor < 30) = count(estimate) FILTER (WHERE table_id = 'B25070' AND floor < 30) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor < 30) > 0 THEN sum(estimate) FILTER (WHERE table_id = 'B25070' AND floor < 30) END AS nb,
           CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) = count(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) > 0 THEN sum(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) END AS b,
           CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 50) = count(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 50) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 50) > 0 THEN sum(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 50) END AS sb,
           max(estimate) FILTER (WHERE variable = 'B19051_001') AS total_households,
           count(*) FILTER (WHERE table_id = 'B25070') AS n_rent
    FROM binned GROUP BY geoid
), d AS (
    SELECT *, total_renting - not_computed AS denom FROM agg WHERE n_rent > 0
)
SELECT geoid, denom, CASE WHEN denom <> 0 THEN b / denom END AS burdened, CASE WHEN denom <> 0 THEN sb / denom END AS severely_burdened,
       CASE WHEN denom <> 0 THEN nb / denom END AS not_burdened, total_renting, total_households,
       CASE WHEN total_households <> 0 THEN total_renting / total_households END AS renting
FROM d
