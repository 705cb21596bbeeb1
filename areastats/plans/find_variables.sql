-- Variables whose label or concept contains 'median', ignoring case.
SELECT name AS variable, label, concept FROM acs_dictionary
WHERE survey = 'acs5' AND year = 2019
  AND (contains(lower(label), 'median') OR contains(lower(concept), 'median'))
