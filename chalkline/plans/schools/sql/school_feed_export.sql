WITH typed AS (
    SELECT * EXCLUDE (academic_progress, test_scores, equity_scores, star_rating),
           try_cast(regexp_extract(COLUMNS('^(academic_progress|test_scores|equity_scores|star_rating)$'),
                                   '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS '\1'
    FROM {{staged_schools}}
),
scaled AS (
    SELECT *,
           (test_scores - min(test_scores) OVER ())
               / nullif(max(test_scores) OVER () - min(test_scores) OVER (), 0) AS test,
           (academic_progress - min(academic_progress) OVER ())
               / nullif(max(academic_progress) OVER () - min(academic_progress) OVER (), 0) AS progress,
           (equity_scores - min(equity_scores) OVER ())
               / nullif(max(equity_scores) OVER () - min(equity_scores) OVER (), 0) AS equity
    FROM typed
)
SELECT nullif(school_name, '') AS school_name, nullif(address, '') AS address,
       rating AS gso_rating, academic_progress, test_scores, equity_scores, school_types, star_rating,
       nullif(review_link, '') AS review_link, nullif(school_link, '') AS school_link, nullif(city, '') AS city,
       is_prek, is_elementary, is_middle, is_high,
       test AS normalized_test_scores, progress AS normalized_academic_progress, equity AS normalized_equity_scores,
       list_avg([test, progress, equity]) AS composite_score, score_category,
       latitude || ',' || longitude AS coordinates, latitude, longitude
FROM scaled
