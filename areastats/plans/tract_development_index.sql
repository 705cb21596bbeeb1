-- Development index and its sub-scores per tract.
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
        WHERE survey = 'acs5' AND year = 2019 AND geo_level IN ('tract') AND table_id IN ('S2001', 'S1501', 'S1401') AND variable IN ('S2001_C01_002', 'S1501_C02_014', 'S1501_C02_015', 'S1501_C02_013', 'S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024', 'S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')
    ) WHERE rn = 1
),
inputs AS (
    SELECT geoid,
           max(estimate) FILTER (WHERE variable = 'S2001_C01_002') AS pers_earn,
           max(estimate) FILTER (WHERE variable = 'S1501_C02_014') AS hs_grad,
           max(estimate) FILTER (WHERE variable = 'S1501_C02_015') AS bac_deg,
           max(estimate) FILTER (WHERE variable = 'S1501_C02_013') AS grad_deg,
           CASE WHEN count(estimate) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) = 6 AND count(*) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) = 6
                THEN sum(estimate) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) END AS num,
           CASE WHEN count(estimate) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) = 6 AND count(*) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) = 6
                THEN sum(estimate) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) END AS den,
           CASE WHEN count(*) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) = count(moe) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND count(*) FILTER (WHERE variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (variable IN ('S1401_C01_014', 'S1401_C01_016', 'S1401_C01_018', 'S1401_C01_020', 'S1401_C01_022', 'S1401_C01_024')) AND coalesce(estimate = 0, false)), 0)) END AS num_moe,
           CASE WHEN count(*) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) = count(moe) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND count(*) FILTER (WHERE variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) > 0 THEN sqrt(coalesce(sum(moe * moe) FILTER (WHERE (variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND NOT coalesce(estimate = 0, false)), 0) + coalesce(max(moe) FILTER (WHERE (variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND coalesce(estimate = 0, false)) * max(moe) FILTER (WHERE (variable IN ('S1401_C01_013', 'S1401_C01_015', 'S1401_C01_017', 'S1401_C01_019', 'S1401_C01_021', 'S1401_C01_023')) AND coalesce(estimate = 0, false)), 0)) END AS den_moe
    FROM cells GROUP BY geoid
), life AS (
    SELECT lpad(CAST(tract_id AS VARCHAR), 11, '0') AS geoid, e0 AS life_exp FROM tract_life_raw
), base AS (
    SELECT i.geoid, bac_deg, grad_deg, hs_grad, pers_earn, l.life_exp, CASE WHEN den <> 0 THEN round_even(num / den * 100 * 10, 0) / 10 END AS school_enroll
    FROM inputs i LEFT JOIN life l ON i.geoid = l.geoid
), tract_scored AS (
    SELECT *, (life_exp - 66) / 24.0 * 10 AS ahdi_health,
           (hs_grad / 100 + bac_deg / 100 + grad_deg / 100 - 0.5) / 1.5 * 10 AS ahdi_ed_attainment,
           (school_enroll - 60) / 35.0 * 10 AS ahdi_ed_enroll,
           (CASE WHEN pers_earn > 0 THEN log10(pers_earn) END - log10(17234.09))
               / (log10(72914) - log10(17234.09)) * 10 AS ahdi_income FROM base
)
SELECT geoid, bac_deg, grad_deg, hs_grad, pers_earn, life_exp, school_enroll,
       ahdi_health, ahdi_ed_attainment, ahdi_ed_enroll,
       2 * ahdi_ed_attainment / 3 + ahdi_ed_enroll / 3 AS ahdi_ed,
       ahdi_income,
       (ahdi_health + (2 * ahdi_ed_attainment / 3 + ahdi_ed_enroll / 3) + ahdi_income) / 3 AS ahdi
FROM tract_scored
