WITH catalog AS ($song_catalog), matched AS (
    SELECT start_time::DATE AS day,
           (SELECT count(*) FROM stored_songs WHERE title = p.song AND duration >= p.length) AS songs,
           (SELECT count(*) FROM stored_artists WHERE name = p.artist) AS artists,
           EXISTS (FROM catalog WHERE title = p.song AND duration = p.length AND artist_name = p.artist) AS is_exact
    FROM ($valid_plays) p
)
SELECT day, count(*) AS plays, count(*) FILTER (songs > 0 AND artists > 0) AS both_ids,
       count(*) FILTER (songs > 0 AND artists = 0) AS song_only,
       count(*) FILTER (songs = 0 AND artists > 0) AS artist_only,
       count(*) FILTER (songs = 0 AND artists = 0) AS neither, count(*) FILTER (is_exact) AS exact,
       sum(greatest(songs, 1) * greatest(artists, 1))::BIGINT AS facts
FROM matched
GROUP BY day
