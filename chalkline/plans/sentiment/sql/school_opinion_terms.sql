WITH counts AS (
    SELECT school_name, address, if(weight > 0, 'positive', 'negative') AS tone, word, count(DISTINCT review) AS reviews
    FROM raw_school_review
    JOIN {{text_words}} ON review = review_text
    WHERE address IS NOT NULL AND weight <> 0
    GROUP BY ALL
)
SELECT school_name, address, tone, (row_number() OVER commonest)::INTEGER AS term_rank, word, reviews
FROM counts
WINDOW commonest AS (PARTITION BY school_name, address, tone ORDER BY reviews DESC, word)
QUALIFY term_rank <= 5
