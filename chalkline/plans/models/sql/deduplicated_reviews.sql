-- The rows of the deduplicated fact, without their hashed id.
SELECT md5(school_name || '-' || address) AS school_id, * EXCLUDE (highlights)
FROM reviews_sentiment
QUALIFY 1 = row_number() OVER (
    PARTITION BY school_name, address, review
    ORDER BY polarity DESC NULLS FIRST, subjectivity NULLS FIRST, sentiment NULLS FIRST,
             positive_highlights NULLS FIRST, negative_highlights NULLS FIRST, processed_review NULLS FIRST
)
