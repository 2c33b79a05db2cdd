-- Every record of every landed file, the header being number 1. An empty field is null.
WITH files AS (SELECT *, regexp_extract_all(content, '(?:"[^"]*"|[^"\n])+') AS records FROM stage_files),
records AS (
    SELECT path, feed, modified_at, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM files
)
SELECT path, feed, modified_at, record_no,
       [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
FROM records
