WITH cities AS (
    SELECT regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS city,
           unnest(['e', 'm', 'h']) AS grade,
           unnest(['Elementary', 'Middle', 'High']) AS grade_name
    FROM crawl_cities
)
SELECT *, 'https://listings.example/' || replace(lower(city), ' ', '-') || '/schools/?gradeLevels=' || grade AS url
FROM cities
WHERE city <> ''
