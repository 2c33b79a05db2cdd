WITH counts AS (
    SELECT path, feed, count(record_no) AS rows_parsed, count(reason) AS rows_rejected
    FROM stage_files
    LEFT JOIN {{feed_records}} USING (path, feed)
    WHERE feed IN ('schools', 'reviews')
    GROUP BY path, feed
)
SELECT path, feed,
       CASE WHEN rows_parsed = 0 THEN 'empty'
            WHEN rows_rejected = 0 THEN 'loaded'
            WHEN rows_rejected = rows_parsed THEN 'failed'
            ELSE 'partial' END AS status,
       rows_parsed, rows_parsed - rows_rejected AS rows_loaded, rows_rejected
FROM counts
