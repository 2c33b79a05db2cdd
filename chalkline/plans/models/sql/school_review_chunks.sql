WITH numbered AS (
    SELECT *, (rank() OVER (PARTITION BY school_id ORDER BY review_id // 65536) - 1) // 65536 AS chunk_no
    FROM {{reviews_fact}}
)
SELECT school_id, chunk_no, count(*) AS review_count,
       count(polarity) AS scored_count, sum(polarity) AS polarity_sum,
       string_agg(sentiment, ', ' ORDER BY review_id) AS sentiments,
       string_agg(positive_highlights, ' ' ORDER BY review_id) AS positive_highlights,
       string_agg(negative_highlights, ' ' ORDER BY review_id) AS negative_highlights
FROM numbered
GROUP BY school_id, chunk_no
