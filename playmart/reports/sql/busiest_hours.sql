SELECT hour, count(*) AS plays
FROM stored_songplays JOIN stored_time USING (start_time)
GROUP BY hour
ORDER BY plays DESC, hour NULLS LAST
LIMIT 10
