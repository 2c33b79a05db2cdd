WITH ratings AS (SELECT city, school_name, address, max(gso_rating) AS rating FROM geoencoded_schools GROUP BY ALL),
polarities AS (SELECT school_name, address, avg(polarity) AS polarity FROM reviews_sentiment GROUP BY ALL)
SELECT city, count(*) AS schools, avg(rating) AS mean_rating, avg(polarity) AS mean_polarity,
       if(schools >= 3 AND count(DISTINCT rating) > 1 AND count(DISTINCT polarity) > 1, corr(rating, polarity), NULL)
           AS correlation
FROM ratings
JOIN polarities USING (school_name, address)
WHERE city IS NOT NULL AND rating IS NOT NULL AND polarity IS NOT NULL
GROUP BY city
