WITH places AS (
    SELECT school_name, address, city, latitude, longitude, count(*) AS source_rows,
           abs(latitude) <= 90 AND abs(longitude) <= 180 AS on_globe
    FROM geoencoded_schools
    GROUP BY ALL
),
homes AS (
    SELECT city, floor(latitude) AS y, floor(longitude) AS x
    FROM places
    WHERE on_globe AND (latitude <> 0 OR longitude <> 0)
    GROUP BY city, y, x
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, y DESC, x DESC) = 1
)
SELECT school_name, address, city, latitude, longitude,
       CASE WHEN coalesce(latitude, longitude) IS NULL THEN 'missing'
            WHEN latitude + longitude IS NULL THEN 'half_missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN on_globe AND y IS NULL THEN NULL
            WHEN on_globe AND abs(floor(latitude) - y) <= 1 AND abs(floor(longitude) - x) IN (0, 1, 359) THEN NULL
            WHEN abs(floor(longitude) - y) <= 1 AND abs(floor(latitude) - x) IN (0, 1, 359) THEN 'swapped'
            WHEN on_globe THEN 'far_from_city'
            ELSE 'off_globe' END AS problem,
       source_rows
FROM places
LEFT JOIN homes USING (city)
WHERE problem IS NOT NULL
