WITH song_records AS ($scan_song_files)
SELECT * FROM ($dim_songs) LEFT JOIN ($dim_artists) USING (artist_id)
