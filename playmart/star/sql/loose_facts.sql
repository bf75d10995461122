-- The facts, without ids, that the surrounding statement's "plays" make with the stored catalog.
SELECT p.start_time, p.user_id, p.level, s.song_id, a.artist_id, p.session_id, p.location, p.user_agent,
       p.file_path, p.line_no
FROM plays p
LEFT JOIN stored_songs s ON s.title = p.song AND s.duration >= p.length
LEFT JOIN stored_artists a ON a.name = p.artist
