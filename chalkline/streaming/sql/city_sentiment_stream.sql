WITH cities AS (SELECT school_name || '-' || address AS school, min(city) AS city FROM geoencoded_schools GROUP BY ALL)
SELECT city, count(*) AS reviews, count(*) FILTER (sentiment = 'negative') AS negative,
       avg(polarity) AS mean_polarity, max(modified_at) AS last_file_at
FROM {{accepted_reviews}}
LEFT JOIN cities ON school = school_name || '-' || address
GROUP BY city
