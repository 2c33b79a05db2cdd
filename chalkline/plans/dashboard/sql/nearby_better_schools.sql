SELECT a.school_name, a.address, (row_number() OVER nearest)::INTEGER AS nearness,
       b.school_name AS better_name, b.address AS better_address, distance_km
FROM {{school_distances}}
WHERE list_contains(a.categories, 'Below Average') AND list_contains(b.categories, 'Above Average')
  AND (a.school_name <> b.school_name OR a.address <> b.address)
WINDOW nearest AS (PARTITION BY a.school_name, a.address ORDER BY distance_km, b.school_name, b.address)
QUALIFY nearness <= 3
