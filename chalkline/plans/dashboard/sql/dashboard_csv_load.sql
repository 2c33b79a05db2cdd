WITH records AS (SELECT * FROM {{csv_records}} WHERE feed = 'dashboard'),
typed AS (
    SELECT header.fields AS names, data.fields AS texts,
           [if(isfinite(number), number, NULL) FOR number IN [
               try_cast(regexp_extract(field, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
               FOR field IN data.fields
           ]] AS numbers
    FROM records AS data
    JOIN records AS header ON header.path = data.path AND header.record_no = 1 AND data.record_no > 1
),
named AS (
    SELECT map(names, texts) AS text, map(names, numbers) AS number,
           map(names, list_transform(texts, lambda t, i: (lower(t) = 'false' OR numbers[i] = 0) IS NOT TRUE)) AS flag
    FROM typed
)
SELECT text['School Name'] AS school_name, text['City'] AS city, text['Address'] AS address,
       number['lat'] AS lat, number['lon'] AS lon, text['Score Category'] AS score_category,
       number['Composite Score'] AS composite_score, number['Academic Progress'] AS academic_progress,
       number['Test Scores'] AS test_scores, number['Star Rating'] AS star_rating, text['School Types'] AS school_types,
       flag['IsPreK'] AS is_prek, flag['IsElementary'] AS is_elementary, flag['IsMiddle'] AS is_middle,
       flag['IsHigh'] AS is_high, flag['Private'] AS is_private, flag['Public District'] AS is_public_district,
       flag['Public Charter'] AS is_public_charter
FROM named
WHERE lat IS NOT NULL AND lon IS NOT NULL
