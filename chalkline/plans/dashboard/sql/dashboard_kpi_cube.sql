WITH by_grade AS (SELECT *, unnest(['All'] || grades) AS grade_level FROM {{offered_schools}} WHERE on_map),
by_type AS (SELECT *, unnest(['All'] || sectors) AS school_type FROM by_grade),
choices AS (
    SELECT *, max(composite_score) OVER (PARTITION BY city, grade_level, school_type) AS highest
    FROM (SELECT * FROM by_type WHERE city IS NOT NULL UNION ALL SELECT * REPLACE (NULL AS city) FROM by_type)
)
SELECT city, grade_level, school_type, count(*) AS school_rows, avg(composite_score) AS mean_composite_score,
       count(*) FILTER (composite_score = highest) AS top_performing,
       count(*) FILTER (score_category = 'Below Average') AS needing_attention,
       count(*) FILTER (score_category = 'Above Average') AS above_average,
       count(*) FILTER (score_category IS DISTINCT FROM 'Data Not Available') AS with_scores
FROM choices
GROUP BY city, grade_level, school_type
