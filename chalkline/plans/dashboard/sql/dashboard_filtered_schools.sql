SELECT filter_id, school_name, city, address, academic_progress, test_scores, star_rating,
       score_category, composite_score, lat, lon
FROM {{selected_schools}}
