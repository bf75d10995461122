-- songplay_id and loaded_id are left out, since facts may be numbered in any order.
SELECT p.file_path, p.line_no,
    coalesce(s.song_id, late_song.song_id) AS song_id,
    coalesce(a.artist_id, late_artist.artist_id) AS artist_id,
    if(late_song.song_id IS NULL AND late_artist.artist_id IS NULL, 'kept', 'repaired') AS action
FROM ($valid_plays) p
LEFT JOIN stored_songs s ON s.title = p.song AND s.duration >= p.length
LEFT JOIN stored_artists a ON a.name = p.artist
LEFT JOIN (FROM ($insert_songs) WHERE action = 'inserted') late_song
    ON late_song.title = if(s.song_id IS NULL, p.song, NULL) AND late_song.duration >= p.length
LEFT JOIN (FROM ($insert_artists) WHERE action = 'inserted') late_artist
    ON late_artist.name = if(a.artist_id IS NULL, p.artist, NULL)
