-- The plays that have a valid time and user, under warehouse names.
SELECT file_path, line_no, ts, make_timestamp(ts * 1000) AS start_time, TRY_CAST(userId AS BIGINT) AS user_id,
       firstName AS first_name, lastName AS last_name, gender, level, song, artist, length,
       CAST(sessionId AS VARCHAR) AS session_id, location, userAgent AS user_agent
FROM log_events
WHERE page = 'NextSong' AND ts BETWEEN 0 AND 4102444799999 AND regexp_full_match(userId, '[0-9]{1,18}')
