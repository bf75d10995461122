WITH links(table_name, column_name) AS (
    VALUES ('songplays', 'user_id'), ('songplays', 'song_id'), ('songplays', 'artist_id'),
           ('songplays', 'start_time'), ('songs', 'artist_id')
), used(table_name, column_name, value) AS (
    SELECT 'songplays', 'user_id', user_id::VARCHAR FROM stored_songplays
    UNION ALL SELECT 'songplays', 'song_id', song_id FROM stored_songplays
    UNION ALL SELECT 'songplays', 'artist_id', artist_id FROM stored_songplays
    UNION ALL SELECT 'songplays', 'start_time', start_time::VARCHAR FROM stored_songplays
    UNION ALL SELECT 'songs', 'artist_id', artist_id FROM stored_songs
)
SELECT l.table_name, l.column_name, count(u.table_name) AS rows_checked,
       count(u.table_name) - count(u.value) AS null_rows,
       count(u.value) FILTER (k.value IS NULL) AS orphan_rows,
       count(DISTINCT u.value) FILTER (k.value IS NULL) AS orphan_keys
FROM links l
LEFT JOIN used u ON u.table_name = l.table_name AND u.column_name = l.column_name
LEFT JOIN ($stored_keys) k ON k.column_name = u.column_name AND k.value = u.value
GROUP BY l.table_name, l.column_name
