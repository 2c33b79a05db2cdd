WITH reviews AS (
    SELECT school_name, address, review_text AS review, min(extracted_at) AS first_seen
    FROM raw_school_review
    GROUP BY ALL
)
SELECT school_name, address, first_seen, count(*) AS new_reviews,
       count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       avg(polarity) AS new_polarity, any_value(so_far) AS polarity_so_far
FROM (
    SELECT *, avg(polarity) OVER (PARTITION BY school_name, address ORDER BY first_seen) AS so_far
    FROM reviews
    JOIN {{review_scoring_stream}} USING (school_name, address, review)
)
GROUP BY school_name, address, first_seen
