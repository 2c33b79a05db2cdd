SELECT fields[1] AS school_name,
       fields[2] AS address,
       fields[3]::DOUBLE AS gso_rating,
       fields[4]::DOUBLE AS academic_progress,
       fields[5]::DOUBLE AS test_scores,
       fields[6]::DOUBLE AS equity_scores,
       [label[2:-2] FOR label IN regexp_extract_all(fields[7], '''[^'']*''|"[^"]*"')] AS school_types,
       fields[8]::DOUBLE AS star_rating,
       fields[9] AS review_link,
       fields[10] AS school_link,
       fields[11] AS city,
       fields[12]::BOOLEAN AS is_prek,
       fields[13]::BOOLEAN AS is_elementary,
       fields[14]::BOOLEAN AS is_middle,
       fields[15]::BOOLEAN AS is_high,
       fields[16]::DOUBLE AS normalized_test_scores,
       fields[17]::DOUBLE AS normalized_academic_progress,
       fields[18]::DOUBLE AS normalized_equity_scores,
       fields[19]::DOUBLE AS composite_score,
       fields[20] AS score_category,
       fields[21] AS coordinates,
       fields[22]::DOUBLE AS latitude,
       fields[23]::DOUBLE AS longitude,
       path,
       modified_at
FROM {{feed_records}}
WHERE feed = 'schools' AND reason IS NULL
