WITH sentences AS (
    SELECT DISTINCT school_name, address, if(score > 0, 'positive', 'negative') AS tone, sentence, score
    FROM raw_school_review
    JOIN {{sentence_scores}} ON review = review_text
    WHERE address IS NOT NULL
)
SELECT school_name, address, tone, (row_number() OVER strongest)::INTEGER AS highlight_rank, sentence, score
FROM sentences
WINDOW strongest AS (PARTITION BY school_name, address, tone ORDER BY abs(score) DESC, sentence)
QUALIFY highlight_rank <= 3
