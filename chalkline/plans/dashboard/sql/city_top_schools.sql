WITH best AS (
    SELECT city, grade_level, (row_number() OVER by_score)::INTEGER AS school_rank,
           school_name, address, max(composite_score) AS composite_score
    FROM (SELECT *, unnest(grades) AS grade_level FROM {{offered_schools}})
    WHERE city IS NOT NULL AND school_name IS NOT NULL AND address IS NOT NULL AND composite_score IS NOT NULL
    GROUP BY city, grade_level, school_name, address
    WINDOW by_score AS (PARTITION BY city, grade_level ORDER BY max(composite_score) DESC, school_name, address)
    QUALIFY school_rank <= 10
)
SELECT best.*, count(r.school_name) AS review_count, avg(polarity) AS polarity
FROM best
LEFT JOIN reviews_sentiment AS r USING (school_name, address)
GROUP BY ALL
