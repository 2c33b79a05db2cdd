SELECT DISTINCT md5(school_name || '-' || address) AS school_id,
       school_name, address, school_link, school_types, is_prek, is_elementary, is_middle, is_high
FROM geoencoded_schools
