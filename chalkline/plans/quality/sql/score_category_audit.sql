WITH rated AS (
    SELECT *, CASE WHEN gso_rating IS NULL THEN 'Data Not Available'
                   WHEN gso_rating <= 4 THEN 'Below Average'
                   WHEN gso_rating BETWEEN 5 AND 6 THEN 'Average'
                   ELSE 'Above Average' END AS rating_category
    FROM geoencoded_schools
)
SELECT score_category, rating_category, count(*) AS school_rows,
       min(composite_score) AS min_composite, max(composite_score) AS max_composite,
       score_category IS NOT DISTINCT FROM rating_category AS agrees
FROM rated
GROUP BY score_category, rating_category
