SELECT * FROM stored_songplays WHERE song_id IS NOT NULL AND artist_id IS NOT NULL ORDER BY songplay_id LIMIT 5
