WITH ranked AS (
    SELECT date_trunc('week', start_time)::DATE AS week_start, song_id, s.title, s.artist_id, count(*) AS plays,
           count(DISTINCT user_id) AS listeners,
           row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, song_id)::INT AS position
    FROM stored_songplays JOIN stored_songs s USING (song_id)
    GROUP BY week_start, song_id, s.title, s.artist_id
)
SELECT r.week_start, r.position, r.song_id, r.title, a.name AS artist_name, r.plays, r.listeners,
       earlier.position AS previous_position
FROM ranked r
LEFT JOIN ranked earlier ON earlier.song_id = r.song_id AND earlier.week_start = r.week_start - 7
LEFT JOIN stored_artists a ON a.artist_id = r.artist_id
WHERE r.position <= 10
