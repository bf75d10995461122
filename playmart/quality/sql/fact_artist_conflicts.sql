SELECT song_id, title, s.artist_id AS song_artist_id, f.artist_id AS fact_artist_id, count(*) AS facts,
       max(start_time) AS last_seen
FROM stored_songplays f JOIN stored_songs s USING (song_id)
WHERE f.artist_id <> s.artist_id
GROUP BY ALL
