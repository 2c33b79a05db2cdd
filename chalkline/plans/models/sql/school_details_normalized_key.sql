SELECT school_id, school_name, address, city, school_link, review_link,
       if(school_types = [], '', array_to_string(school_types, ',')) AS school_types, COLUMNS('^is_')
FROM {{normalized_schools}}
