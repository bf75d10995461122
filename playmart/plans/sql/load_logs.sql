-- songplay_id is left out, since facts may be numbered in any order.
WITH log_events AS ($parsed_log_lines)
SELECT f.* EXCLUDE (file_path, line_no), u.last_name, u.level AS user_level, t.week, t.weekday
FROM ($fact_songplays) f
LEFT JOIN ($dim_users) u ON u.user_id = f.user_id
LEFT JOIN ($dim_time) t ON t.start_time = f.start_time
