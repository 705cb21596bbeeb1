-- Numeric age bounds of the sex-by-age labels.
WITH d AS (
    SELECT survey, year, name AS variable, string_split(replace(label, ':', ''), '!!') AS path
    FROM acs_dictionary WHERE starts_with(name, 'B01001_')
), lc AS (
    SELECT survey, year, variable, path[3] AS sex, path[-1] AS age FROM d
    WHERE len(path) = 4 AND path[3] IN ('Male', 'Female')
)
SELECT survey, year, variable, sex, age AS age_label, CASE WHEN regexp_full_match(age, 'Under (\d+) years') THEN 0
                WHEN regexp_full_match(age, '(\d+) (to|and) (\d+) years') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years and over') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER) END AS start,
           CASE WHEN regexp_full_match(age, 'Under (\d+) years') THEN TRY_CAST(regexp_extract(age, '(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) (to|and) (\d+) years') THEN TRY_CAST(regexp_extract(age, '(\d+) years$', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years') THEN TRY_CAST(regexp_extract(age, '^(\d+)', 1) AS INTEGER)
                WHEN regexp_full_match(age, '(\d+) years and over') THEN 500 END AS "end"
FROM lc
