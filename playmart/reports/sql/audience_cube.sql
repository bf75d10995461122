SELECT grouping(f.level, u.gender, t.weekday)::INT AS rolled_up, f.level, u.gender, t.weekday, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(DISTINCT session_id) AS sessions
FROM stored_songplays f LEFT JOIN stored_users u USING (user_id) LEFT JOIN stored_time t USING (start_time)
GROUP BY CUBE (f.level, u.gender, t.weekday)
HAVING count(*) > 0
