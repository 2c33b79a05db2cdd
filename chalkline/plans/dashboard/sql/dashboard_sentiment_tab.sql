WITH schools AS (
    SELECT DISTINCT filter_id, school_name, address, [school_name, address] AS school
    FROM {{selected_schools}}
    WHERE school_name IS NOT NULL AND address IS NOT NULL
)
SELECT filter_id, count(DISTINCT school) AS schools,
       count(DISTINCT school) FILTER (r.school_name IS NOT NULL) AS reviewed_schools, count(r.school_name) AS reviews,
       count(*) FILTER (sentiment = 'positive') AS positive, count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative,
       avg(polarity) AS mean_polarity, avg(subjectivity) AS mean_subjectivity
FROM dashboard_filters
LEFT JOIN schools USING (filter_id)
LEFT JOIN reviews_sentiment AS r USING (school_name, address)
GROUP BY filter_id
