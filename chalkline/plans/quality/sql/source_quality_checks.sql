WITH schools AS (
    SELECT 'geoencoded_schools' AS source_table, count(*) AS rows_checked,
           count(*) FILTER (school_name IS NULL OR address IS NULL) AS key_missing,
           count(*) FILTER (school_name IS NOT NULL AND address IS NOT NULL AND copies > 1) AS key_repeated,
           count(*) FILTER (
               coalesce(score_category, '') NOT IN ('Below Average', 'Average', 'Above Average', 'Data Not Available')
           ) AS category_unknown,
           count(*) FILTER (gso_rating < 1 OR gso_rating > 10) AS rating_range,
           count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180) AS position_range,
           count(*) FILTER ((latitude IS NULL) <> (longitude IS NULL)) AS position_half
    FROM (SELECT *, count(*) OVER (PARTITION BY school_name, address) AS copies FROM geoencoded_schools)
),
reviews AS (
    SELECT 'reviews_sentiment' AS source_table, count(*) AS rows_checked,
           count(*) FILTER (school_name IS NULL OR address IS NULL) AS key_missing,
           count(*) FILTER (coalesce(review, '') = '') AS review_empty,
           count(*) FILTER (coalesce(sentiment, '') NOT IN ('positive', 'neutral', 'negative')) AS sentiment_unknown,
           count(*) FILTER (abs(polarity) > 1) AS polarity_range,
           count(*) FILTER (subjectivity < 0 OR subjectivity > 1) AS subjectivity_range
    FROM reviews_sentiment
)
SELECT source_table, rule, rows_checked, rows_failed, rows_failed = 0 AS passed
FROM (
    UNPIVOT (SELECT * FROM schools UNION ALL BY NAME SELECT * FROM reviews)
    ON COLUMNS(* EXCLUDE (source_table, rows_checked)) INTO NAME rule VALUE rows_failed
)
