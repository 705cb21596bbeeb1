-- Variables whose label differs from the previous year's.
SELECT cur.survey, cur.name AS variable, cur.year, prev.label AS previous_label, cur.label,
       replace(cur.label, ':', '') = replace(prev.label, ':', '') AS colon_only
FROM acs_dictionary cur JOIN acs_dictionary prev
  ON cur.survey = prev.survey AND cur.name = prev.name AND prev.year = cur.year - 1
WHERE cur.label <> prev.label
