SELECT *
FROM (VALUES
    ('location_dim', 'dim', 'view', (SELECT count(*) FROM {{location_dim}})),
    ('school_details_dim', 'dim', 'view', (SELECT count(*) FROM {{school_details_dim}})),
    ('school_performance_dim', 'dim', 'view', (SELECT count(*) FROM {{school_performance_dim}})),
    ('reviews_fact', 'fact', 'table', (SELECT count(*) FROM {{reviews_fact}})),
    ('school_performance_reviews_mart', 'analytics', 'view', (SELECT count(*) FROM {{school_performance_reviews_mart}}))
) AS models (model, layer, materialization, row_count)
