-- The raw schools with the site rating as a number, and name and address in the form in which they are compared.
SELECT *,
       try_cast(regexp_extract(gs_rating, '^ *([0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS rating,
       trim(regexp_replace(lower(school_name), '[[:space:]]+', ' ', 'g'), ' ') AS normalized_name,
       trim(regexp_replace(lower(address), '[[:space:]]+', ' ', 'g'), ' ') AS normalized_address
FROM raw_school_info
