WITH song_records AS ($scan_song_files)
SELECT s.* EXCLUDE (action), a.name AS artist_name
FROM ($insert_songs) s LEFT JOIN ($insert_artists) a ON a.artist_id = s.artist_id
