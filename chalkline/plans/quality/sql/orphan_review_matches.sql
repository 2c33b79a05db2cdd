WITH schools AS (SELECT school_name, address, count(*) AS source_rows FROM geoencoded_schools GROUP BY ALL)
SELECT o.school_name, o.address, o.reviews, count(*) OVER orphan AS candidates,
       md5(s.school_name || '-' || s.address) AS matched_school_id,
       s.school_name AS matched_school_name, s.address AS matched_address
FROM {{orphan_reviews}} AS o
JOIN schools AS s
  ON [trim(regexp_replace(lower(t), '[[:space:]]+', ' ', 'g'), ' ') FOR t IN [o.school_name, o.address]]
   = [trim(regexp_replace(lower(t), '[[:space:]]+', ' ', 'g'), ' ') FOR t IN [s.school_name, s.address]]
WHERE o.reason = 'spelling'
WINDOW orphan AS (PARTITION BY o.school_name, o.address)
QUALIFY row_number() OVER (orphan ORDER BY s.source_rows DESC, s.school_name, s.address) = 1
