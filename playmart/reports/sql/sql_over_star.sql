SELECT s.year, count(*) AS plays,
       count(DISTINCT f.user_id) FILTER (f.user_id IN (SELECT user_id FROM stored_users)) AS listeners,
       count(DISTINCT f.artist_id) FILTER (f.artist_id IN (SELECT artist_id FROM stored_artists)) AS artists,
       sum(s.duration) AS seconds
FROM stored_songplays f JOIN stored_songs s USING (song_id)
WHERE f.level = 'paid' AND f.start_time IN (SELECT start_time FROM stored_time WHERE weekday >= 5)
GROUP BY s.year
