WITH comparisons AS (
    SELECT city, batch_id,
           lag(batch_id) OVER (PARTITION BY city ORDER BY min(extracted_at), batch_id) AS previous_batch_id
    FROM raw_school_info
    GROUP BY city, batch_id
    QUALIFY previous_batch_id IS NOT NULL
),
ratings AS (SELECT city, batch_id, school_name, address, max(rating) AS rating FROM {{rated_schools}} GROUP BY ALL),
sides AS (
    SELECT c.*, school_name, address, rating, r.batch_id = c.batch_id AS is_new
    FROM comparisons AS c
    JOIN ratings AS r ON r.city = c.city AND r.batch_id IN (c.batch_id, c.previous_batch_id)
)
SELECT city, batch_id, previous_batch_id, school_name, address,
       CASE WHEN count(*) = 2 THEN 'rerated' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END AS change,
       max(rating) FILTER (NOT is_new) AS old_rating, max(rating) FILTER (is_new) AS new_rating
FROM sides
GROUP BY city, batch_id, previous_batch_id, school_name, address
HAVING count(*) = 1 OR old_rating IS DISTINCT FROM new_rating
