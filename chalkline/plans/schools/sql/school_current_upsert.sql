SELECT school_name, address, city, gs_rating, academic_progress, test_scores, equity_scores, school_link,
       min(extracted_at) OVER school AS first_seen, extracted_at AS last_seen
FROM raw_school_info
WINDOW school AS (PARTITION BY school_name, address)
QUALIFY 1 = row_number() OVER (
    school ORDER BY extracted_at DESC, city DESC, gs_rating DESC NULLS LAST, academic_progress DESC NULLS LAST,
                    test_scores DESC NULLS LAST, equity_scores DESC NULLS LAST, school_link DESC NULLS LAST
)
