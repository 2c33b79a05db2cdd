SELECT * EXCLUDE (batch_id, rating) FROM {{staged_schools}}
