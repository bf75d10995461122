WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, song_id FROM stored_songplays)
    WHERE session_id IS NOT NULL AND song_id IS NOT NULL
)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS together, a.sessions AS sessions_a,
       b.sessions AS sessions_b,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM held) / (a.sessions * b.sessions) AS lift
FROM held a JOIN held b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
HAVING count(*) >= 3
