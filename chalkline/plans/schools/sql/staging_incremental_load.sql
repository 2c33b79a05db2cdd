SELECT batch_id, score_category, count(*) AS staged_rows, count(latitude) AS geocoded_rows,
       count(*) FILTER (is_prek) AS prek_rows, count(*) FILTER (is_elementary) AS elementary_rows,
       count(*) FILTER (is_middle) AS middle_rows, count(*) FILTER (is_high) AS high_rows
FROM {{staged_schools}}
GROUP BY batch_id, score_category
