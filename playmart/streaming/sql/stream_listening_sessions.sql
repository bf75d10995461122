WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800000 AS after_pause FROM ($valid_plays)
)
SELECT user_id, min(start_time) AS started, max(start_time) AS ended, count(*) AS plays
FROM (SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM paused)
GROUP BY user_id, session_no
