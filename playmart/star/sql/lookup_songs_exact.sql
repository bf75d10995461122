SELECT e.file_path, e.line_no, e.song, e.artist, e.length, c.song_id, c.artist_id
FROM log_events e
LEFT JOIN ($song_catalog) c ON c.title = e.song AND c.artist_name = e.artist AND c.duration = e.length
WHERE e.page = 'NextSong'
