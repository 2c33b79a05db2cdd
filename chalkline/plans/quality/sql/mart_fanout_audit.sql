WITH names AS (SELECT school_id, min(school_name) AS school_name FROM {{location_dim}} GROUP BY school_id)
SELECT school_id, school_name,
       max(model_rows) FILTER (model = 'location_dim') AS location_rows,
       max(model_rows) FILTER (model = 'school_details_dim') AS details_rows,
       max(model_rows) FILTER (model = 'school_performance_dim') AS performance_rows,
       location_rows * details_rows * performance_rows AS mart_rows
FROM names
JOIN {{model_keys}} USING (school_id)
GROUP BY school_id, school_name
HAVING mart_rows > 1
