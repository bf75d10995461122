SELECT file_path, line_no, session_id || '-' || ts AS play_key, start_time, user_id, level, song, artist,
       session_id, location, user_agent, length
FROM ($valid_plays)
