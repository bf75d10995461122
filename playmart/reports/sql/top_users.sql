SELECT user_id, concat_ws(' ', first_name, last_name) AS full_name, gender, location, count(*) AS plays
FROM stored_songplays JOIN stored_users USING (user_id, level)
GROUP BY ALL
ORDER BY plays DESC, user_id, location NULLS LAST
LIMIT 10
