SELECT table_name[8:] AS table_name, column_name, ordinal_position::INT AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       ordinal_position = 1 AS is_key,
       is_key OR table_name[8:] || '.' || column_name IN (
           'songplays.start_time', 'songplays.user_id', 'users.first_name', 'users.last_name',
           'songs.title', 'songs.artist_id', 'songs.duration', 'artists.name') AS is_required,
       0::BIGINT AS row_count
FROM information_schema.columns
WHERE starts_with(columns.table_name, 'stored_')
