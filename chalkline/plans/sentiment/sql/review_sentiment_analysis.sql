WITH picked AS (
    SELECT review,
           string_agg(sentence, '. ' ORDER BY sentence_no) AS highlights,
           string_agg(sentence, '. ' ORDER BY sentence_no) FILTER (score > 0) AS positive_highlights,
           string_agg(sentence, '. ' ORDER BY sentence_no) FILTER (score < 0) AS negative_highlights
    FROM {{sentence_scores}}
    GROUP BY review
)
SELECT school_name, address, review, processed_review, coalesce(polarity, 0) AS polarity,
       coalesce(subjectivity, 0) AS subjectivity, coalesce(sentiment, 'neutral') AS sentiment,
       highlights, positive_highlights, negative_highlights
FROM (SELECT school_name, address, review_text AS review FROM raw_school_review)
LEFT JOIN {{text_scores}} USING (review)
LEFT JOIN picked USING (review)
