-- songplay_id is left out, since facts may be numbered in any order.
SELECT p.start_time, p.user_id, p.level, c.song_id, c.artist_id, p.session_id, p.location, p.user_agent,
       p.file_path, p.line_no
FROM ($valid_plays) p
LEFT JOIN ($song_catalog) c ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
