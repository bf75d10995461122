WITH active AS (
    SELECT DISTINCT user_id, start_time::DATE AS heard, min(start_time::DATE) OVER (PARTITION BY user_id) AS first_heard
    FROM stored_songplays
)
SELECT day, count(*) FILTER (heard = day) AS daily_users,
       count(DISTINCT user_id) FILTER (heard > day - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(*) FILTER (first_heard = day) AS new_users, daily_users / users_28d AS stickiness
FROM (SELECT DISTINCT heard AS day FROM active) JOIN active ON heard BETWEEN day - 27 AND day
GROUP BY day
