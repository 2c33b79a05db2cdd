-- The dashboard's schools with the sidebar choices that each fits; an unknown flag counts as set.
SELECT *,
       list_where(['Pre-K', 'Elementary', 'Middle', 'High'],
                  [flag IS NOT FALSE FOR flag IN [is_prek, is_elementary, is_middle, is_high]]) AS grades,
       list_where(['Private', 'Public District', 'Public Charter'],
                  [flag IS NOT FALSE FOR flag IN [is_private, is_public_district, is_public_charter]]) AS sectors,
       lat IS NOT NULL AND lon IS NOT NULL AS on_map
FROM dashboard_schools
