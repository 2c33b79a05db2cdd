SELECT md5(school_name || '-' || address) AS school_id, school_name, address, city, gso_rating, composite_score,
       score_category, latitude, longitude, path, modified_at
FROM {{accepted_schools}}
WHERE school_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY school_id
    ORDER BY modified_at DESC, path DESC, composite_score DESC NULLS LAST, gso_rating DESC NULLS LAST,
             latitude DESC NULLS LAST, longitude DESC NULLS LAST, school_name DESC, city DESC NULLS LAST,
             score_category DESC NULLS LAST
)
