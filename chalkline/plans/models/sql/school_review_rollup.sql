SELECT md5(school_name || '-' || address) AS school_id, count(*) AS review_count, avg(polarity) AS polarity,
       coalesce(string_agg(sentiment, ', ' ORDER BY review NULLS FIRST, sentiment), '') AS sentiments,
       coalesce(string_agg(positive_highlights, ' ' ORDER BY review NULLS FIRST, positive_highlights), '')
           AS positive_highlights,
       coalesce(string_agg(negative_highlights, ' ' ORDER BY review NULLS FIRST, negative_highlights), '')
           AS negative_highlights
FROM reviews_sentiment
GROUP BY school_id
