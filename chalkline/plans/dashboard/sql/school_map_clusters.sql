WITH RECURSIVE neighbours AS (
    SELECT {school_name: a.school_name, address: a.address, lat: a.lat, lon: a.lon} AS school,
           {school_name: b.school_name, address: b.address, lat: b.lat, lon: b.lon} AS other
    FROM {{school_distances}}
    WHERE distance_km <= 1
),
connected AS (
    SELECT school, other FROM neighbours
    UNION
    SELECT connected.school, neighbours.other FROM connected JOIN neighbours ON neighbours.school = connected.other
)
SELECT school.school_name, school.address, min(md5(other.school_name || '-' || other.address)) AS cluster_id,
       count(*) AS cluster_size, avg(other.lat) AS center_lat, avg(other.lon) AS center_lon
FROM connected
GROUP BY ALL
