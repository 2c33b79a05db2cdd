-- The school source under the key that ignores case and outer spaces.
SELECT md5(list_reduce([lower(trim(part, ' ')) FOR part IN [school_name, address, city, coordinates]],
                       lambda joined, part: joined || part)) AS school_id,
       *
FROM geoencoded_schools
