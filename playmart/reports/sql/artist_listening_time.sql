WITH credits AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY user_id, session_id, start_time) AS weight
    FROM (SELECT DISTINCT user_id, session_id, start_time, song_id FROM stored_songplays)
    JOIN stored_songs USING (song_id)
)
SELECT date_trunc('month', start_time)::DATE AS month, artist_id, name, sum(weight) AS plays,
       sum(weight * duration) AS seconds, count(DISTINCT user_id) AS listeners, count(DISTINCT song_id) AS songs
FROM credits LEFT JOIN stored_artists USING (artist_id)
GROUP BY ALL
