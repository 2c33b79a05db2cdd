-- The reviews of a single file are numbered in the order in which they are stored.
SELECT row_number() OVER () AS review_id, md5(school_name || '-' || address) AS school_id,
       * EXCLUDE (processed_review, highlights)
FROM reviews_sentiment
