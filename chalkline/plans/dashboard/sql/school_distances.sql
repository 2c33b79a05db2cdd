-- Every two schools at most five kilometres apart, each school also paired with itself.
WITH schools AS (
    SELECT school_name, address, min([lat, lon])[1] AS lat, min([lat, lon])[2] AS lon,
           list(score_category) AS categories
    FROM dashboard_schools
    WHERE school_name IS NOT NULL AND address IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY school_name, address
)
SELECT a, b,
       2 * 6371.0088 * asin(sqrt(least(1,
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
       ))) AS distance_km
FROM schools AS a
JOIN schools AS b ON b.lat BETWEEN a.lat - 0.05 AND a.lat + 0.05
WHERE distance_km <= 5
