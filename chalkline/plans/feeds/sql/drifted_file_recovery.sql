WITH drifted AS (SELECT path, feed FROM {{feed_header_check}} WHERE status IN ('reordered', 'wrong_width')),
headers AS (
    SELECT path, [types[list_position(names, lower(trim(name, ' ')))] FOR name IN fields] AS types,
           list_has_any([lower(trim(name, ' ')) FOR name IN fields], ['school_name', 'address']) AS names_school
    FROM {{csv_records}} JOIN {{feed_columns}} USING (feed)
    WHERE record_no = 1
),
records AS (
    SELECT path,
           names_school AND len(fields) = len(types)
           AND NOT list_contains(list_transform(fitting_types, lambda fit, i: list_contains(fit, types[i])), false)
               AS recovered
    FROM {{typed_records}} JOIN headers USING (path)
)
SELECT path, feed, count(recovered) AS rows_parsed, count(*) FILTER (recovered) AS rows_recovered,
       count(*) FILTER (NOT recovered) AS rows_rejected
FROM drifted
LEFT JOIN records USING (path)
GROUP BY path, feed
