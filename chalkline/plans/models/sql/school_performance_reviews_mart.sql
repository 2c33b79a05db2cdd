WITH summary AS (
    SELECT school_id, avg(polarity) AS polarity,
           coalesce(string_agg(sentiment, ', ' ORDER BY review_id), '') AS sentiments,
           coalesce(string_agg(positive_highlights, ' ' ORDER BY review_id), '') AS positive_highlights,
           coalesce(string_agg(negative_highlights, ' ' ORDER BY review_id), '') AS negative_highlights
    FROM {{reviews_fact}}
    GROUP BY school_id
)
SELECT place.* EXCLUDE (school_id),
       details.* EXCLUDE (school_id, school_name, address, school_types),
       performance.* EXCLUDE (school_id, school_name, address),
       summary.* EXCLUDE (school_id)
FROM {{location_dim}} AS place
JOIN {{school_details_dim}} AS details USING (school_id)
JOIN {{school_performance_dim}} AS performance USING (school_id)
LEFT JOIN summary USING (school_id)
