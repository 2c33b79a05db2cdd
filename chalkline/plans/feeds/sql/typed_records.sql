-- The records after the header, with the types that each field could be loaded as.
SELECT *,
       [list_where(['VARCHAR', 'DOUBLE', 'BOOLEAN', 'VARCHAR[]'], [fits IS NOT FALSE FOR fits IN [
            true,
            regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND (field IS NULL OR coalesce(isfinite(try_cast(field AS DOUBLE)), false)),
            lower(field) IN ('true', 'false'),
            regexp_full_match(field, '\[ *((''[^'']*''|"[^"]*")( *, *(''[^'']*''|"[^"]*"))*)? *\]')
        ]]) FOR field IN fields] AS fitting_types
FROM {{csv_records}}
WHERE record_no > 1
