WITH controls (control, choices) AS (
    SELECT 'city', list_concat(['All'], list(DISTINCT city ORDER BY city))
    FROM {{offered_schools}}
    WHERE on_map AND city IS NOT NULL
    UNION ALL SELECT 'grade_level', ['All', 'Pre-K', 'Elementary', 'Middle', 'High']
    UNION ALL SELECT 'school_type', ['All', 'Private', 'Public District', 'Public Charter']
    UNION ALL SELECT 'score_category', ['All', 'Below Average', 'Average', 'Above Average']
)
SELECT control, generate_subscripts(choices, 1) - 1 AS choice_no, unnest(choices) AS choice FROM controls
