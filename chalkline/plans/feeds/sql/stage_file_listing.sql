SELECT path, feed, modified_at, strlen(content) AS size_bytes, md5(content) AS checksum,
       if(content = '', NULL, nullif(first_value(path) OVER same_content, path)) AS copy_of
FROM stage_files
WINDOW same_content AS (PARTITION BY feed, content ORDER BY modified_at, path)
