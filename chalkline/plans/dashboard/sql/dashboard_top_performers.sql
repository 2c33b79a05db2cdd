SELECT filter_id, school_name, city, address, composite_score
FROM {{selected_schools}}
QUALIFY composite_score = max(composite_score) OVER (PARTITION BY filter_id)
