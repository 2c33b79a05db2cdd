-- The data records of the school and review feeds, with the reason if they cannot be loaded by position.
SELECT *,
       list_position(list_transform(fitting_types, lambda fit, i: list_contains(fit, types[i])), false) AS bad_at,
       CASE WHEN len(fields) <> len(names) THEN 'field_count' WHEN bad_at > 0 THEN 'bad_value' END AS reason
FROM {{typed_records}}
JOIN {{feed_columns}} USING (feed)
