SELECT md5(school_name || '-' || address) AS school_id, count(*) AS review_count,
       count(polarity) AS scored_count, avg(polarity) AS polarity,
       count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative
FROM reviews_sentiment
WHERE school_id IS NOT NULL
GROUP BY school_id
