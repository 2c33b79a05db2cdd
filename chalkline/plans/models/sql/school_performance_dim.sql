SELECT md5(school_name || '-' || address) AS school_id,
       school_name, address, gso_rating, academic_progress, test_scores, equity_scores, score_category
FROM geoencoded_schools
