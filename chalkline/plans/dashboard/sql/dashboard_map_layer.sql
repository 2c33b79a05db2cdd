SELECT filter_id, lat, lon, school_name, address, score_category,
       CASE score_category WHEN 'Below Average' THEN 'crimson'
                           WHEN 'Average' THEN 'orange'
                           WHEN 'Above Average' THEN 'lightskyblue'
                           WHEN 'Data Not Available' THEN 'grey' END AS color,
       composite_score, coalesce(composite_score, 0.7) AS visual_size, academic_progress, test_scores, school_types
FROM {{selected_schools}}
