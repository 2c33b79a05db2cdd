WITH ids AS {{model_keys}},
failing AS (
    SELECT model, 'not_null' AS test, model_rows AS failures FROM ids WHERE school_id IS NULL
    UNION ALL
    SELECT model, 'unique', 1 FROM ids WHERE school_id IS NOT NULL AND model_rows > 1
    UNION ALL
    SELECT model, 'relationships', model_rows
    FROM ids ANTI JOIN {{location_dim}} USING (school_id)
    WHERE school_id IS NOT NULL
)
SELECT model, test, coalesce(sum(failures), 0)::BIGINT AS failures, count(failures) = 0 AS passed
FROM (VALUES
    ('location_dim', 'not_null'), ('location_dim', 'unique'),
    ('school_details_dim', 'not_null'), ('school_details_dim', 'unique'),
    ('school_performance_dim', 'not_null'), ('school_performance_dim', 'unique'),
    ('reviews_fact', 'not_null'), ('reviews_fact', 'relationships')
) AS tests (model, test)
LEFT JOIN failing USING (model, test)
GROUP BY model, test
