SELECT * EXCLUDE (modified_at) FROM {{accepted_schools}}
