WITH headers AS (
    SELECT path, [lower(trim(coalesce(field, ''), ' ')) FOR field IN fields] AS header
    FROM {{csv_records}}
    WHERE record_no = 1
),
compared AS (
    SELECT path, feed, content, names, coalesce(header, []) AS found,
           [name FOR name IN names IF NOT list_contains(found, name)] AS missing_columns,
           [name FOR name IN found IF NOT list_contains(names, name)] AS extra_columns
    FROM stage_files
    JOIN {{feed_columns}} USING (feed)
    LEFT JOIN headers USING (path)
)
SELECT path, feed,
       CASE WHEN content = '' THEN 'empty'
            WHEN found = names THEN 'ok'
            WHEN len(found) <> len(names) THEN 'wrong_width'
            WHEN len(missing_columns) + len(extra_columns) = 0 THEN 'reordered'
            ELSE 'renamed' END AS status,
       missing_columns, extra_columns
FROM compared
