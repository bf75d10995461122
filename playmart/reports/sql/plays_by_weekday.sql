SELECT weekday, count(*) AS plays
FROM stored_songplays JOIN stored_time USING (start_time)
GROUP BY weekday
ORDER BY plays DESC, weekday NULLS LAST
