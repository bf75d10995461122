-- songplay_id is left out, since facts may be numbered in any order.
WITH song_records AS ($scan_song_files), stored_songs AS ($dim_songs), stored_artists AS ($dim_artists)
SELECT f.* EXCLUDE (last_name, user_level, week, weekday), s.title, a.name AS artist_name, user_level, weekday
FROM ($load_logs) f
LEFT JOIN stored_songs s ON s.song_id = f.song_id
LEFT JOIN stored_artists a ON a.artist_id = f.artist_id
