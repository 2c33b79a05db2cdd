WITH addresses AS (
    SELECT address, normalized_address, count(*) AS school_rows
    FROM {{rated_schools}}
    WHERE address IS NOT NULL
    GROUP BY ALL
)
SELECT address, school_rows, count(place_id) AS candidates, arg_min(place_id, preference) AS place_id,
       arg_min(latitude, preference) AS latitude, arg_min(longitude, preference) AS longitude
FROM addresses
LEFT JOIN {{places}} USING (normalized_address)
GROUP BY address, school_rows
