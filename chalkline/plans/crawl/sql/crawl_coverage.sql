WITH planned AS (SELECT url FROM {{crawl_start_urls}}),
urls AS (
    SELECT url FROM planned
    UNION
    SELECT url FROM listing_pages WHERE ends_with(url, '?gradeLevels=' || grade)
)
SELECT url,
       url IN (SELECT url FROM planned) AS planned,
       count(page_id) AS attempts,
       count(html) AS landed,
       max(fetched_at) FILTER (html IS NOT NULL) AS last_landed_at,
       CASE WHEN attempts = 0 THEN 'missing' WHEN landed = 0 THEN 'failed' ELSE 'landed' END AS status
FROM urls
LEFT JOIN listing_pages USING (url)
GROUP BY url
