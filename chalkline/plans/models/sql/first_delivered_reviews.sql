-- The rows of the incremental fact, without their number. The stored reviews come before any file.
SELECT md5(school_name || '-' || address) AS school_id,
       * EXCLUDE (processed_review, highlights, path, modified_at), path AS source_path
FROM (SELECT * FROM reviews_sentiment UNION ALL BY NAME SELECT * FROM {{accepted_reviews}})
QUALIFY 1 = rank() OVER (PARTITION BY school_name, address, review ORDER BY modified_at NULLS FIRST, path)
