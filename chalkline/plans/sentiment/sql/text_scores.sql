SELECT review,
       string_agg(word, ' ' ORDER BY sentence_no, word_no) FILTER (weight IS DISTINCT FROM 0) AS processed_review,
       avg(nullif(weight, 0)) / 100 AS polarity,
       count(nullif(weight, 0)) / count(*) AS subjectivity,
       CASE WHEN sum(weight) > 0 THEN 'positive' WHEN sum(weight) < 0 THEN 'negative' END AS sentiment
FROM {{text_words}}
GROUP BY review
