SELECT feed, make_timestamp(epoch_us(modified_at))::DATE AS file_day, count(*) AS files,
       sum(strlen(content))::BIGINT AS size_bytes,
       sum(rows_loaded)::BIGINT AS rows_loaded, sum(rows_rejected)::BIGINT AS rows_rejected
FROM stage_files
JOIN {{staging_bulk_load}} USING (path, feed)
GROUP BY feed, file_day
