WITH schools AS (
    SELECT md5(school_name || '-' || address) AS school_id, path IS NULL AS stored,
           (school_name, address, city, coordinates, latitude, longitude) AS place,
           (school_name, address, school_link, school_types, is_prek, is_elementary, is_middle, is_high) AS details
    FROM (SELECT * FROM geoencoded_schools UNION ALL BY NAME SELECT * FROM {{accepted_schools}})
),
sizes AS (
    SELECT school_id, bool_or(NOT stored) AS redelivered,
           count(DISTINCT place) FILTER (stored) * count(DISTINCT details) FILTER (stored) * count(*) FILTER (stored)
               AS rows_before,
           count(DISTINCT place) * count(DISTINCT details) * count(*) AS rows_after
    FROM schools
    WHERE school_id IS NOT NULL
    GROUP BY school_id
),
reviews AS (
    SELECT md5(school_name || '-' || address) AS school_id, count(path) AS new_reviews,
           avg(polarity) FILTER (path IS NULL) AS polarity_before, avg(polarity) AS polarity_after
    FROM (SELECT * FROM reviews_sentiment UNION ALL BY NAME SELECT * FROM {{accepted_reviews}})
    GROUP BY school_id
)
SELECT school_id, rows_before, rows_after, coalesce(new_reviews, 0) AS new_reviews,
       if(rows_before > 0, polarity_before, NULL) AS polarity_before, polarity_after
FROM sizes
LEFT JOIN reviews USING (school_id)
WHERE redelivered OR new_reviews > 0
