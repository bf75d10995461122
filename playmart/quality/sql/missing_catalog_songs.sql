SELECT artist, song, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       artist IN (SELECT name FROM stored_artists) AS artist_known,
       song IN (SELECT title FROM stored_songs) AS title_known
FROM ($valid_plays) ANTI JOIN ($song_catalog) ON title = song AND artist_name = artist
WHERE artist IS NOT NULL AND song IS NOT NULL
GROUP BY artist, song
