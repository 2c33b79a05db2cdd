SELECT batch_id, city, min(extracted_at) AS extracted_at, count(*) AS card_rows,
       count(DISTINCT (school_name, address)) AS schools,
       count(*) FILTER (coalesce(address, '') = '') AS no_address,
       count(*) FILTER (gs_rating IS NULL) AS no_rating,
       count(gs_rating) - count(rating) AS bad_rating,
       count(*) FILTER (coalesce(academic_progress, test_scores, equity_scores) IS NULL) AS no_subratings,
       count(*) FILTER (len(school_types) = 0) AS no_types,
       count(*) FILTER (review_link IS NULL) AS no_review_link,
       count(*) FILTER (review_link NOT LIKE 'http%') AS bad_review_link
FROM {{rated_schools}}
GROUP BY batch_id, city
