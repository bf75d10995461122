-- Every key of the five stored tables, as text.
SELECT 'songplays' AS table_name, 'songplay_id' AS column_name, songplay_id::VARCHAR AS value FROM stored_songplays
UNION ALL SELECT 'users', 'user_id', user_id::VARCHAR FROM stored_users
UNION ALL SELECT 'songs', 'song_id', song_id FROM stored_songs
UNION ALL SELECT 'artists', 'artist_id', artist_id FROM stored_artists
UNION ALL SELECT 'time', 'start_time', start_time::VARCHAR FROM stored_time
