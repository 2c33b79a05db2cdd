SELECT review, sentence_no, sentence, sum(weight)::BIGINT AS score
FROM {{text_words}}
GROUP BY ALL
HAVING score <> 0
