WITH paired AS (SELECT * FROM stored_songplays JOIN stored_time USING (start_time))
SELECT grain, value, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(*) / (SELECT count(*) FROM paired) AS share
FROM (SELECT user_id, unnest(['hour', 'day', 'week', 'month', 'year', 'weekday']) AS grain,
             unnest([hour, day, week, month, year, weekday]) AS value
      FROM paired)
GROUP BY grain, value
