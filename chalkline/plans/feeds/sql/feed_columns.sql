-- Each feed is meant to have the columns of its staging source, in order.
SELECT 'schools' AS feed, list(column_name) AS names, list(column_type) AS types
FROM (DESCRIBE SELECT * FROM geoencoded_schools)
UNION ALL
SELECT 'reviews', list(column_name), list(column_type)
FROM (DESCRIBE SELECT * FROM reviews_sentiment)
