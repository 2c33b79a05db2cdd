WITH schools AS (
    SELECT md5(school_name || '-' || address) AS school_id, school_name, address, city, latitude, longitude,
           gso_rating, composite_score, score_category, count(*) OVER (PARTITION BY school_id) AS source_rows
    FROM geoencoded_schools
    WHERE school_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY school_id
        ORDER BY composite_score DESC NULLS LAST, gso_rating DESC NULLS LAST, latitude DESC NULLS LAST,
                 longitude DESC NULLS LAST, school_name DESC, city DESC NULLS LAST, score_category DESC NULLS LAST
    )
),
reviews AS (
    SELECT school_id, count(*) AS review_count, avg(polarity) AS polarity FROM {{deduplicated_reviews}} GROUP BY ALL
)
SELECT schools.*, coalesce(review_count, 0) AS review_count, polarity
FROM schools
LEFT JOIN reviews USING (school_id)
