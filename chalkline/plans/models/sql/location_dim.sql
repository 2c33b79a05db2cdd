SELECT DISTINCT md5(school_name || '-' || address) AS school_id,
       school_name, address, city, coordinates, latitude, longitude
FROM geoencoded_schools
