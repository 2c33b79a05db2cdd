WITH schools AS (SELECT *, max(composite_score) OVER (PARTITION BY filter_id) AS highest FROM {{selected_schools}})
SELECT filter_id,
       round_even(avg(composite_score), 0) AS average_composite_score,
       count(*) FILTER (composite_score = highest) AS top_performing,
       count(*) FILTER (score_category = 'Below Average') AS needing_attention,
       count(*) FILTER (score_category = 'Above Average') AS above_average,
       count(lat) FILTER (score_category IS DISTINCT FROM 'Data Not Available') AS with_scores,
       if(with_scores = 0, 0, 100 * needing_attention / with_scores) AS needing_attention_pct,
       if(with_scores = 0, 0, 100 * above_average / with_scores) AS above_average_pct
FROM (SELECT filter_id FROM dashboard_filters)
LEFT JOIN schools USING (filter_id)
GROUP BY filter_id
