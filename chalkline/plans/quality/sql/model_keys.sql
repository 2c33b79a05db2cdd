-- How many rows each school id has in each model.
SELECT model, school_id, count(*) AS model_rows
FROM (
    SELECT 'location_dim' AS model, school_id FROM {{location_dim}}
    UNION ALL SELECT 'school_details_dim', school_id FROM {{school_details_dim}}
    UNION ALL SELECT 'school_performance_dim', school_id FROM {{school_performance_dim}}
    UNION ALL SELECT 'reviews_fact', school_id FROM {{reviews_fact}}
)
GROUP BY model, school_id
