WITH pairs AS (
    SELECT school_name, address, md5(school_name || '-' || address) AS school_id, count(*) AS source_rows,
           [trim(regexp_replace(lower(t), '[[:space:]]+', ' ', 'g'), ' ') FOR t IN [school_name, address]] AS spelling
    FROM geoencoded_schools
    WHERE school_id IS NOT NULL
    GROUP BY school_name, address
)
SELECT school_name, address, school_id, count(*) OVER (PARTITION BY school_id) AS pairs_sharing_id,
       count(*) OVER (PARTITION BY spelling) AS spellings, source_rows
FROM pairs
QUALIFY pairs_sharing_id > 1 OR spellings > 1
