WITH best AS (SELECT DISTINCT ON (normalized_address) * FROM {{places}} ORDER BY preference)
SELECT raw.* EXCLUDE (normalized_name, normalized_address, extracted_at),
       list_contains(school_types, 'Pre-K') AS is_prek,
       list_contains(school_types, 'Elementary school') AS is_elementary,
       list_contains(school_types, 'Middle school') AS is_middle,
       list_contains(school_types, 'High school') AS is_high,
       CASE WHEN rating IS NULL THEN 'Data Not Available'
            WHEN rating <= 4 THEN 'Below Average'
            WHEN rating BETWEEN 5 AND 6 THEN 'Average'
            ELSE 'Above Average' END AS score_category,
       latitude, longitude
FROM {{rated_schools}} AS raw
LEFT JOIN best USING (normalized_address)
