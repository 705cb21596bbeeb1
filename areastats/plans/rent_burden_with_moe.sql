-- Tract rent-burden shares with margins of error.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level = 'tract' AND (table_id = 'B25070' OR variable = 'B19051_001')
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
    SELECT c.geoid, c.variable, c.table_id, c.estimate, c.moe, l.depth, l.path[-1] AS last
    FROM cells c JOIN labels l ON c.variable = l.variable
), binned AS (
    SELECT *, CASE WHEN regexp_full_match(last, 'Less than [0-9.]+ percent') THEN 0.0 WHEN regexp_full_match(last, '[0-9.]+ (to [0-9.]+ percent|percent or more)') THEN TRY_CAST(regexp_extract(last, '^([0-9.]+)', 1) AS DOUBLE) END AS floor FROM lc
), agg AS (
    SELECT geoid,
           max(estimate) FILTER (WHERE table_id = 'B25070' AND depth = 2) AS total,
           max(moe) FILTER (WHERE table_id = 'B25070' AND depth = 2) AS total_moe,
           max(estimate) FILTER (WHERE table_id = 'B25070' AND last = 'Not computed') AS nc,
           max(moe) FILTER (WHERE table_id = 'B25070' AND last = 'Not computed') AS nc_moe,
           CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor < 30) = count(estimate) FILTER (WHERE table_id = 'B25070' AND floor < 30) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor < 30) > 0 THEN sum(estimate) FILTER (WHERE table_id = 'B25070' AND floor < 30) END AS not_burdened_n, CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor < 30) = count(moe) FILTER (WHERE table_id = 'B25070' AND floor < 30) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor < 30) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (table_id = 'B25070' AND floor < 30) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (table_id = 'B25070' AND floor < 30) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (table_id = 'B25070' AND floor < 30) AND coalesce(estimate = 0, false)), 0)) END AS not_burdened_n_moe,
           CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) = count(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) > 0 THEN sum(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) END AS burdened_n, CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) = count(moe) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 30 AND floor < 50) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (table_id = 'B25070' AND floor >= 30 AND floor < 50) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (table_id = 'B25070' AND floor >= 30 AND floor < 50) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (table_id = 'B25070' AND floor >= 30 AND floor < 50) AND coalesce(estimate = 0, false)), 0)) END AS burdened_n_moe,
           CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 50) = count(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 50) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 50) > 0 THEN sum(estimate) FILTER (WHERE table_id = 'B25070' AND floor >= 50) END AS severely_burdened_n, CASE WHEN count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 50) = count(moe) FILTER (WHERE table_id = 'B25070' AND floor >= 50) AND count(*) FILTER (WHERE table_id = 'B25070' AND floor >= 50) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (table_id = 'B25070' AND floor >= 50) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (table_id = 'B25070' AND floor >= 50) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (table_id = 'B25070' AND floor >= 50) AND coalesce(estimate = 0, false)), 0)) END AS severely_burdened_n_moe,
           count(*) FILTER (WHERE table_id = 'B25070') AS n_rent
    FROM binned GROUP BY geoid
), d AS (
    SELECT *, total - nc AS denom, sqrt(total_moe * total_moe + nc_moe * nc_moe) AS denom_moe
    FROM agg WHERE n_rent > 0
)
SELECT geoid, denom, denom_moe,
       CASE WHEN denom <> 0 THEN not_burdened_n / denom END AS not_burdened, CASE WHEN denom <> 0 THEN sqrt(CASE WHEN not_burdened_n_moe * not_burdened_n_moe - (not_burdened_n / denom) * (not_burdened_n / denom) * denom_moe * denom_moe < 0 THEN not_burdened_n_moe * not_burdened_n_moe + (not_burdened_n / denom) * (not_burdened_n / denom) * denom_moe * denom_moe ELSE not_burdened_n_moe * not_burdened_n_moe - (not_burdened_n / denom) * (not_burdened_n / denom) * denom_moe * denom_moe END) / denom END AS not_burdened_moe,
       CASE WHEN denom <> 0 THEN burdened_n / denom END AS burdened, CASE WHEN denom <> 0 THEN sqrt(CASE WHEN burdened_n_moe * burdened_n_moe - (burdened_n / denom) * (burdened_n / denom) * denom_moe * denom_moe < 0 THEN burdened_n_moe * burdened_n_moe + (burdened_n / denom) * (burdened_n / denom) * denom_moe * denom_moe ELSE burdened_n_moe * burdened_n_moe - (burdened_n / denom) * (burdened_n / denom) * denom_moe * denom_moe END) / denom END AS burdened_moe,
       CASE WHEN denom <> 0 THEN severely_burdened_n / denom END AS severely_burdened, CASE WHEN denom <> 0 THEN sqrt(CASE WHEN severely_burdened_n_moe * severely_burdened_n_moe - (severely_burdened_n / denom) * (severely_burdened_n / denom) * denom_moe * denom_moe < 0 THEN severely_burdened_n_moe * severely_burdened_n_moe + (severely_burdened_n / denom) * (severely_burdened_n / denom) * denom_moe * denom_moe ELSE severely_burdened_n_moe * severely_burdened_n_moe - (severely_burdened_n / denom) * (severely_burdened_n / denom) * denom_moe * denom_moe END) / denom END AS severely_burdened_moe
FROM d
