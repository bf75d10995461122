SELECT nullif(regexp_extract(user_agent, '^[^(]*\(([^ ;)]*)', 1), '') AS platform, level, count(*) AS plays,
       count(DISTINCT user_id) AS listeners, count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM stored_songplays
GROUP BY platform, level
