WITH named AS (
    SELECT *, school_name || '-' || address AS joined,
           [trim(regexp_replace(lower(t), '[[:space:]]+', ' ', 'g'), ' ') FOR t IN [school_name, address]] AS spelling
    FROM (
        SELECT school_name, address, count(*) AS reviews FROM reviews_sentiment GROUP BY ALL
        UNION ALL
        SELECT school_name, address, NULL FROM geoencoded_schools
    )
),
schools AS (SELECT * FROM named WHERE reviews IS NULL AND joined IS NOT NULL)
SELECT school_name, address,
       CASE WHEN joined IS NULL THEN 'null_key'
            WHEN spelling IN (SELECT spelling FROM schools) THEN 'spelling'
            ELSE 'unknown_school' END AS reason,
       reviews
FROM named
ANTI JOIN schools USING (joined)
WHERE reviews IS NOT NULL
