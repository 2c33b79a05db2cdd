SELECT lower(trim(supplied.sentiment, ' ')) AS supplied_sentiment,
       coalesce(scored.sentiment, 'neutral') AS lexicon_sentiment,
       count(*) AS reviews,
       avg(abs(coalesce(scored.polarity, 0) - supplied.polarity)) AS mean_abs_gap
FROM reviews_sentiment AS supplied
LEFT JOIN {{text_scores}} AS scored USING (review)
WHERE review IS NOT NULL
GROUP BY ALL
