WITH points AS (
    SELECT *, floor(lat * cells_per_degree)::BIGINT AS cell_y, floor(lon * cells_per_degree)::BIGINT AS cell_x,
           count(score_category) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, score_category) AS alike
    FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM {{offered_schools}} WHERE on_map)
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS school_rows, avg(lat) AS center_lat, avg(lon) AS center_lon,
       avg(composite_score) AS mean_composite_score,
       first(score_category ORDER BY alike DESC, score_category) AS main_category
FROM points
GROUP BY cells_per_degree, cell_y, cell_x
