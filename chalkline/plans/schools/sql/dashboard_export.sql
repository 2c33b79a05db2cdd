SELECT school_name, city, address, latitude AS lat, longitude AS lon, score_category, composite_score,
       academic_progress, test_scores, star_rating,
       if(school_types = [], NULL, array_to_string(school_types, ',')) AS school_types,
       is_prek, is_elementary, is_middle, is_high,
       list_contains(labels, 'private') AS is_private,
       list_contains(labels, 'public district') AS is_public_district,
       list_contains(labels, 'public charter') AS is_public_charter
FROM (SELECT *, [lower(label) FOR label IN school_types] AS labels FROM {{school_feed_export}})
