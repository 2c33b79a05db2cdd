SELECT fields[1] AS school_name,
       fields[2] AS address,
       fields[3] AS review,
       fields[4] AS processed_review,
       fields[5]::DOUBLE AS polarity,
       fields[6]::DOUBLE AS subjectivity,
       fields[7] AS sentiment,
       fields[8] AS highlights,
       fields[9] AS positive_highlights,
       fields[10] AS negative_highlights,
       path,
       modified_at
FROM {{feed_records}}
WHERE feed = 'reviews' AND reason IS NULL
