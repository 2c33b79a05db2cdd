WITH tiles AS (
    SELECT filter_id, greatest(with_scores, 1) AS whole, unnest([1, 2, 3, 4]) AS tile_no,
           unnest(['Average Composite Score', 'Top Performing Schools', 'Schools Needing Attention',
                   'Above Average Schools']) AS title,
           unnest([printf('%.2f', average_composite_score), top_performing::VARCHAR, needing_attention::VARCHAR,
                   above_average::VARCHAR]) AS figure,
           unnest([NULL, NULL, needing_attention, above_average]) AS part
    FROM {{dashboard_kpis}}
)
SELECT filter_id, tile_no, title, figure, printf('(%.2f%%)', round_even(10000 * part / whole, 0) / 100) AS share
FROM tiles
