WITH appearances AS (
    SELECT school_name, address, extracted_at, max(rating) AS rating
    FROM {{rated_schools}}
    WHERE address IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM appearances
    WINDOW earlier AS (PARTITION BY school_name, address ORDER BY extracted_at)
    QUALIFY row_number() OVER earlier = 1 OR rating IS DISTINCT FROM lag(rating) OVER earlier
)
SELECT school_name, address, (row_number() OVER by_time)::INTEGER AS version, rating,
       extracted_at AS valid_from, lead(extracted_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY school_name, address ORDER BY extracted_at)
