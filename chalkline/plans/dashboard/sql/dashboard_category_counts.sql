SELECT filter_id, score_category, count(*) AS school_rows,
       (rank() OVER (PARTITION BY filter_id ORDER BY count(*) DESC))::INTEGER AS category_rank
FROM {{selected_schools}}
WHERE score_category IS NOT NULL
GROUP BY filter_id, score_category
