SELECT f.filter_id, s.*
FROM dashboard_filters AS f
JOIN {{offered_schools}} AS s
  ON (f.name_query = '' OR try(regexp_matches(s.school_name, '(?i)' || f.name_query)))
 AND (list_contains(f.cities, 'All') OR list_contains(f.cities, s.city))
 AND (f.score_category = 'All' OR f.score_category = s.score_category)
 AND (list_has_any(f.grade_levels, ['All'] || s.grades)
      OR NOT list_has_any(f.grade_levels, ['Pre-K', 'Elementary', 'Middle', 'High']))
 AND (list_has_any(f.school_types, ['All'] || s.sectors)
      OR NOT list_has_any(f.school_types, ['Private', 'Public District', 'Public Charter']))
 AND (f.include_no_data OR s.score_category IS DISTINCT FROM 'Data Not Available')
WHERE s.on_map
