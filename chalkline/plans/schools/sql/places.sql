-- The gazetteer's usable places, numbered from the likeliest to the least likely.
SELECT place_id, latitude, longitude,
       trim(regexp_replace(lower(address), '[[:space:]]+', ' ', 'g'), ' ') AS normalized_address,
       row_number() OVER (ORDER BY importance DESC NULLS LAST, place_id) AS preference
FROM gazetteer
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
