SELECT e.file_path, e.line_no, n.song_id, n.title
FROM log_events e
JOIN ($insert_songs) n ON n.action = 'inserted' AND n.title = e.song AND n.duration >= e.length
ANTI JOIN stored_songs s ON s.title = e.song AND s.duration >= e.length
WHERE e.page = 'NextSong'
