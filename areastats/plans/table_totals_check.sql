-- Leaf cells against the published total per table and geography.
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
        WHERE survey = 'acs5' AND table_id IN ('B01001', 'B15002', 'B25070', 'B05012', 'B05001', 'C15002A', 'C15002B', 'C15002C', 'C15002D', 'C15002E', 'C15002F', 'C15002G', 'C15002H', 'C15002I')
    ) WHERE rn = 1
),
d AS (
    SELECT year, name AS variable, split_part(name, '_', 1) AS table_id,
           string_split(replace(label, ':', ''), '!!') AS path
    FROM acs_dictionary WHERE survey = 'acs5' AND split_part(name, '_', 1) IN ('B01001', 'B15002', 'B25070', 'B05012', 'B05001', 'C15002A', 'C15002B', 'C15002C', 'C15002D', 'C15002E', 'C15002F', 'C15002G', 'C15002H', 'C15002I')
), internal AS (
    SELECT DISTINCT year, table_id, array_to_string(path[1:n], '!!') AS prefix
    FROM (SELECT year, table_id, path, unnest(range(1, len(path))) AS n FROM d WHERE len(path) > 1)
), flags AS (
    SELECT d.year, d.variable, len(d.path) AS depth, i.prefix IS NULL AS is_leaf
    FROM d LEFT JOIN internal i ON d.year = i.year AND d.table_id = i.table_id
     AND array_to_string(d.path, '!!') = i.prefix
), checked AS (
    SELECT c.survey, c.year, c.geoid, c.table_id,
           max(c.estimate) FILTER (WHERE f.depth = 2) AS total,
           CASE WHEN count(*) FILTER (WHERE f.is_leaf) = count(c.estimate) FILTER (WHERE f.is_leaf) AND count(*) FILTER (WHERE f.is_leaf) > 0 THEN sum(c.estimate) FILTER (WHERE f.is_leaf) END AS leaf_sum,
           count(*) FILTER (WHERE f.is_leaf) AS n_leaves
    FROM cells c JOIN flags f ON c.year = f.year AND c.variable = f.variable
    GROUP BY ALL
)
SELECT survey, year, geoid, table_id, total, leaf_sum, n_leaves, leaf_sum - total AS gap,
       leaf_sum - total = 0 AS ok
FROM checked
