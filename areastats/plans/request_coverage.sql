-- Counties with and without cells of the ten income tables in every other year.
WITH requests AS (
    SELECT table_id, year FROM
        (SELECT unnest(['B19013', 'B19013A', 'B19013B', 'B19013C', 'B19013D', 'B19013E', 'B19013F', 'B19013G', 'B19013H', 'B19013I']) AS table_id),
        (SELECT unnest([2010, 2012, 2014, 2016, 2018]) AS year)
), cells AS (
    SELECT *, CASE WHEN estimate >= -100000000 THEN estimate END AS value
    FROM acs_estimates WHERE survey = 'acs5'
    QUALIFY row_number() OVER (PARTITION BY survey, year, geoid, variable ORDER BY fetched_at DESC) = 1
), found AS (
    SELECT r.table_id, r.year, g.geoid, count(c.variable) AS cells, count(c.variable) - count(c.value) AS null_cells
    FROM requests r CROSS JOIN (SELECT geoid FROM geo_areas WHERE geo_level = 'county') g
    LEFT JOIN cells c ON c.table_id = r.table_id AND c.year = r.year AND c.geoid = g.geoid
    GROUP BY r.table_id, r.year, g.geoid
)
SELECT table_id, year, count(*) AS areas, count(*) FILTER (WHERE cells > 0) AS landed,
       count(*) FILTER (WHERE cells = 0) AS missing, CAST(sum(cells) AS BIGINT) AS cells, CAST(sum(null_cells) AS BIGINT) AS null_cells
FROM found GROUP BY table_id, year
