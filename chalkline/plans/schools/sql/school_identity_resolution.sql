WITH RECURSIVE sightings AS (
    SELECT DISTINCT {school_name: school_name, address: address} AS school, nullif(school_link, '') AS school_link,
           normalized_name, normalized_address
    FROM {{rated_schools}}
    WHERE address <> ''
),
links AS (
    SELECT a.school, b.school AS other FROM sightings AS a JOIN sightings AS b USING (school_link)
    UNION
    SELECT a.school, b.school FROM sightings AS a JOIN sightings AS b USING (normalized_name, normalized_address)
),
connected AS (
    SELECT school, other FROM links
    UNION
    SELECT connected.school, links.other FROM connected JOIN links ON links.school = connected.other
)
SELECT school.school_name, school.address, md5(school.school_name || '-' || school.address) AS school_id,
       min(md5(other.school_name || '-' || other.address)) AS identity_id, count(*) AS identity_size
FROM connected
GROUP BY ALL
