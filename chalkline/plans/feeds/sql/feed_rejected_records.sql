SELECT path, feed, reason, len(fields)::INTEGER AS field_count,
       if(reason = 'bad_value', names[bad_at], NULL) AS bad_column,
       if(reason = 'bad_value', fields[bad_at], NULL) AS bad_value,
       fields[1] AS first_field
FROM {{feed_records}}
WHERE reason IS NOT NULL
